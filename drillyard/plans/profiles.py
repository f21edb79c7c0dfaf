"""Changes of a cadet's registration over time, from the sign-up forms and those
that were handed in again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillyard.functions import normalize_email, normalize_phone, normalized, parse_date, trimmed
from drillyard.operators.dedup import dedup_by_order
from drillyard.plans import silver


def cadet_history(registration: DataFrame, forms: DataFrame) -> DataFrame:
    """Every version of each cadet's cleaned registration and the dates between which
    it was valid.

    The first version is the cadet's row in ``registration`` (cleaned), valid since ever.
    Later forms follow by date, the largest receipt number counting for each day. A form
    starts a version if any value differs from the one before, full names compared without
    regard to case. Forms without a date are left out."""
    dated = forms.withColumns({silver.KEY: trimmed("dli_number"), "valid_from": parse_date("submitted_on")})
    dated = dated.filter(F.col(silver.KEY).isNotNull() & F.col("valid_from").isNotNull())
    # One form a day also bounds the rows of any one cadet, so the windows below stay small.
    daily = dedup_by_order(dated, [silver.KEY, "valid_from"], [F.col("form_id").desc()])
    values = [c for c in registration.columns if c not in ("dli_number", "dwh_create_date")]
    first = registration.select("dli_number", *values, F.lit(None).cast("date").alias("valid_from"))
    rows = first.unionByName(daily.select(*silver.clean_registration_columns(), "valid_from"))
    by_date = Window.partitionBy("dli_number").orderBy(F.col("valid_from").asc_nulls_first())
    content = F.struct(*[normalized(c).alias(c) if c == "full_name" else F.col(c) for c in values])
    before = F.lag("__content").over(by_date)
    versions = rows.withColumn("__content", content).withColumn("__same", before.isNotNull() & before.eqNullSafe(F.col("__content"))).filter("not __same")
    valid_to = F.lead("valid_from").over(by_date)
    return versions.select(
        "dli_number",
        F.row_number().over(by_date).alias("version"),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().cast("int").alias("is_current"),
        *values,
    )


def profile_changes(registration: DataFrame, forms: DataFrame) -> DataFrame:
    """Identity numbers, emails and phones of which a cadet gave two or more, over all
    raw forms: how many, the smallest and the largest. Spelling makes no difference."""
    columns = ["dli_number", "aadhaar_number", "email", "mobile_number", "alternate_mobile_number"]
    every = registration.select(*columns).unionByName(forms.select(*columns))
    aadhaar = F.regexp_replace("aadhaar_number", "[^0-9]", "")
    email = normalize_email("email")
    phones = {"mobile": normalize_phone("mobile_number"), "alternate_mobile": normalize_phone("alternate_mobile_number")}
    kinds = {
        "aadhaar": F.when(F.length(aadhaar) == 12, aadhaar),
        "email": F.when(email != "", email),
        **{kind: F.when(F.length(phone) == 10, phone) for kind, phone in phones.items()},
    }
    given = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in kinds.items()]))
    values = every.select(trimmed("dli_number").alias("dli_number"), given.alias("x")).select("dli_number", "x.kind", "x.value")
    return (
        values.filter(F.col("dli_number").isNotNull() & F.col("value").isNotNull())
        .groupBy("dli_number", "kind")
        .agg(F.count_distinct("value").alias("value_count"), F.min("value").alias("first_value"), F.max("value").alias("last_value"))
        .filter("value_count >= 2")
    )
