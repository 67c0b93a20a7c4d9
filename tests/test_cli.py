import pytest

from chairside.__main__ import find_job
from chairside.plans import publish, reports


def test_jobs_are_found_by_name():
    assert find_job("patient_count") is reports.patient_count
    assert find_job("clean_clinic_data") is publish.clean_clinic_data
    with pytest.raises(SystemExit):
        find_job("no_such_job")
