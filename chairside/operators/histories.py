"""How care goes on over time: cases waiting for treatment, and episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairside.functions.labels import fold
from chairside.operators.links import unique_treatments
from chairside.sources.tables import ClinicTables

#: Days between contacts that end an episode of care when there are more.
GAP = 90


def untreated_over_time(db: ClinicTables) -> DataFrame:
    """``diagnosis, days, at_risk, treated, untreated_share``: the share still untreated after so many days.

    Cases without a treatment count for as long as they were watched, until the last
    treatment of all. Cases move as counts per label and day after the joins.
    """
    last = db.treatment_info.agg(F.max("treatment_date")).first()[0]
    treated = db.treatment_info.groupBy("did").agg(F.min("treatment_date").alias("first_day"), F.lit(True).alias("has_treatment"))
    days = F.greatest(F.datediff(F.coalesce("first_day", F.lit(last).cast("date")), "visit_date"), F.lit(0))
    counts = (db.diagnosis_info.select("did", "cid", "diagnosis")
              .join(db.consultation_info.where("visit_date is not null").select("cid", "visit_date"), "cid")
              .join(treated, "did", "left").where("has_treatment is null or first_day is not null")
              .groupBy("diagnosis", days.alias("days")).agg(F.count(F.lit(1)).alias("cases"), F.count("first_day").alias("treated"))
              .groupBy(fold("diagnosis").alias("_fold"), "days")
              .agg(F.min("diagnosis").alias("diagnosis"), F.sum("cases").alias("cases"), F.sum("treated").alias("treated")))
    label = Window.partitionBy("_fold")
    later = label.orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = label.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("at_risk", F.sum("cases").over(later))
            .withColumn("untreated_share", F.product(1 - F.col("treated") / F.col("at_risk")).over(earlier))
            .withColumn("diagnosis", F.min("diagnosis").over(label)).where("treated > 0")
            .select("diagnosis", "days", "at_risk", "treated", "untreated_share"))


def care_episodes(db: ClinicTables, gap: int = GAP) -> DataFrame:
    """A patient's visits and treatments, parted where more than ``gap`` days lie between two contacts.

    Contacts are added up per patient and day first, so a patient has no more rows than
    days. Contacts without a date or a patient are left out.
    """
    visits = db.consultation_info.where("pid is not null").select("cid", "pid", "visit_date")
    gross = db.billing_info.groupBy("tid").agg(F.sum("gross_amount").alias("billed"))
    treatments = (unique_treatments(db.treatment_info.where("treatment_date is not null"), "did", "treatment_date").join(gross, "tid", "left")
                  .groupBy("did", "treatment_date").agg(F.count(F.lit(1)).alias("treatments"), F.sum("billed").alias("billed"))
                  .join(db.diagnosis_info.select("did", "cid"), "did").join(visits.select("cid", "pid"), "cid")
                  .select("pid", F.col("treatment_date").alias("day"), F.lit(0).alias("visits"), "treatments", "billed"))
    seen = visits.where("visit_date is not null").select("pid", F.col("visit_date").alias("day"), F.lit(1).alias("visits"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("visits", "treatments", "billed")]
    days = seen.unionByName(treatments, True).groupBy("pid", "day").agg(*sums)
    by_day = Window.partitionBy("pid").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap, F.lit(True)).cast("int")
    return (days.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(by_day).cast("int"))
            .groupBy("pid", "episode").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), *sums)
            .withColumn("billed", F.col("billed").cast("decimal(20,2)")))
