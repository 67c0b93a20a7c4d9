from chairside.session import cluster_conf


def test_shuffle_partitions_follow_the_expected_shuffle_volume():
    conf = cluster_conf(shuffle_bytes=20 * 1024**4)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 81920
    assert "spark.sql.shuffle.partitions" not in cluster_conf()
