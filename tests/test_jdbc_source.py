"""The JDBC layer without a database: partition predicates for parallel reads."""

from chairside.sources.jdbc import key_bucket_predicates


def test_one_predicate_per_bucket_covers_every_key():
    preds = key_bucket_predicates("pid", 4)
    assert preds == [f"MOD(CRC32(pid), 4) = {i}" for i in range(4)]
    custom = key_bucket_predicates("cid", 2, bucket_expr="abs(hashtext({key})) % {n}")
    assert custom == ["abs(hashtext(cid)) % 2 = 0", "abs(hashtext(cid)) % 2 = 1"]
