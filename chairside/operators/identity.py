"""Patient identity clusters: registrations linked through a shared phone or e-mail.

Everyone who shares an identifier (``phone:<number>``, ``email:<address>``) is linked to
the smallest patient id that has it, so a number shared by a third of all patients costs
one link per patient. Clusters are the connected components of these links, however
long the chains are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.operators.components import connected_components
from chairside.sources.tables import ClinicTables
from chairside.sources.workspace import stored


def identity_edges(db: ClinicTables) -> DataFrame:
    """``pid, ident`` edges: exact non-empty phone numbers and case-folded, trimmed e-mails."""
    p = db.patient_info
    phone = (p.where(F.col("contact_no").isNotNull() & (F.col("contact_no") != ""))
             .select("pid", F.concat(F.lit("phone:"), F.col("contact_no")).alias("ident")))
    email = F.lower(F.trim(F.col("email")))
    mail = (p.where(F.col("email").isNotNull() & (email != ""))
            .select("pid", F.concat(F.lit("email:"), email).alias("ident")))
    return phone.unionByName(mail).distinct()


def identity_links(edges: DataFrame) -> DataFrame:
    """``a, b``: each pid with the smallest pid of each of its identifiers.

    The smallest ones are written first: Spark can then split the join at an identifier
    that very many patients share.
    """
    smallest = stored(edges.groupBy("ident").agg(F.min("pid").alias("b")), "smallest-patients")
    return edges.join(smallest, "ident").select(F.col("pid").alias("a"), "b")


def patient_identity_clusters(db: ClinicTables) -> DataFrame:
    """``pid, cluster_id, cluster_size`` for patients in clusters of two or more."""
    labels = connected_components(identity_links(identity_edges(db))).toDF("pid", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.where(F.col("cluster_size") > 1), "label")
            .select("pid", F.col("label").alias("cluster_id"), "cluster_size"))
