"""Patient-level expressions: display names and age bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed reporting date used by the age reports.
REPORT_DATE = dt.date(2024, 6, 1)

# Age band labels. The by-age count writes its middle bands with an en dash (U+2013);
# the diagnosis breakdown writes them with a plain hyphen.
AGE_BANDS_EN_DASH = ("<18", "18–35", "36–55", "56+")
AGE_BANDS_HYPHEN = ("<18", "18-35", "36-55", "56+")


def patient_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(dob: Column | str, as_of: dt.date = REPORT_DATE) -> Column:
    """Completed years from ``dob`` to ``as_of``; a 29 February birthday turns over on 1 March."""
    d = F.col(dob) if isinstance(dob, str) else dob
    ref = as_of.year * 10000 + as_of.month * 100 + as_of.day
    return F.call_function("div", F.lit(ref) - _yyyymmdd(d), F.lit(10000))


def age_band(dob: Column | str, as_of: dt.date = REPORT_DATE,
             labels: tuple[str, str, str, str] = AGE_BANDS_EN_DASH) -> Column:
    """Age band with inclusive bounds; a NULL birth date falls in the oldest band."""
    age = age_years(dob, as_of)
    return (F.when(age < 18, labels[0])
            .when(age.between(18, 35), labels[1])
            .when(age.between(36, 55), labels[2])
            .otherwise(labels[3]))
