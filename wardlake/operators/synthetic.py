"""Synthetic hospital tables with planted defects, generated on the executors.

Every random choice is a keyed draw (``wardlake.functions.draws``): a hash of
the seed, a tag naming the attribute and the row's own values. Output is
therefore the same for the same parameters on any cluster shape, and copies of
a row draw independently through their copy number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.draws import keyed_index, keyed_uniform
from wardlake.operators.sequence import with_dense_ids
from wardlake.schemas import (
    ADMISSION_TYPES, CLAIM_STATUSES, DEPARTMENTS, DISCHARGE_DISPOSITIONS, ICD10_CODES, INSURERS, SPECIALTIES,
)

# Small vocabularies for invented person and place names.
FIRST_NAMES = ("Avery", "Blake", "Casey", "Dana", "Emery", "Finley", "Gray", "Harper", "Jordan", "Kendall",
               "Logan", "Morgan", "Noel", "Parker", "Quinn", "Reese", "Rowan", "Sage", "Taylor", "Wren")
LAST_NAMES = ("Abbott", "Barrow", "Calder", "Dalton", "Ellery", "Fairley", "Garland", "Hollis", "Ingram",
              "Jessup", "Keller", "Lowell", "Marsh", "Norwood", "Oakley", "Prescott", "Radley", "Sutton",
              "Thorne", "Whitlock")
STREETS = ("Main St", "Oak Ave", "Maple Dr", "Cedar Ln", "Pine Rd", "Elm St", "Lake Blvd", "Hill Ct")
CITIES = ("Riverton", "Lakeside", "Fairview", "Greenville", "Springdale", "Ashford", "Brookfield", "Milton")
STATES = ("CA", "TX", "NY", "FL", "IL", "PA", "OH", "GA", "NC", "MI")

_COPY_CHUNK_ROWS = 100_000


def pick(values: tuple[str, ...], index: Column) -> Column:
    """``values[index]`` for a 0-based integer column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def with_copy_numbers(df: DataFrame, name: str = "_copy", chunk_rows: int = _COPY_CHUNK_ROWS) -> DataFrame:
    """Numbers identical rows 1..c so that copies can draw independently.

    Identical rows are counted by a two-phase aggregate; each distinct row is then
    expanded back into its copies in chunks of ``chunk_rows``, spread over the
    cluster, so a row repeated very many times never lands whole on one task.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / chunk_rows).cast("int"))))
    first = F.col("_chunk") * chunk_rows + 1
    last = F.least(F.col("_c"), (F.col("_chunk") + 1) * chunk_rows)
    spread = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism, "_chunk", *cols[:1])
    return spread.select(*cols, F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias(name))


def generate_patients(spark: SparkSession, patient_ids: DataFrame | int, *, seed: int = 42,
                      as_of: str = "2026-01-01") -> DataFrame:
    """Patient rows for the given ids (a DataFrame with patient_id, or a count n
    for ids 1..n): invented name and address, age 0-95, gender, insurer."""
    if isinstance(patient_ids, int):
        patient_ids = spark.range(1, patient_ids + 1).select(F.col("id").alias("patient_id"))
    pid = F.col("patient_id")

    def draw(tag, n):
        return keyed_index(seed, tag, n, pid)

    birth = F.date_sub(F.lit(as_of).cast("date"), keyed_index(seed, "age_days", 96 * 365, pid))
    return patient_ids.select(
        pid,
        pick(FIRST_NAMES, draw("first", len(FIRST_NAMES))).alias("first_name"),
        pick(LAST_NAMES, draw("last", len(LAST_NAMES))).alias("last_name"),
        F.date_format(birth, "yyyy-MM-dd").alias("date_of_birth"),
        pick(("M", "F"), draw("gender", 2)).alias("gender"),
        F.concat_ws(" ", (draw("house", 9899) + 100).cast("string"), pick(STREETS, draw("street", len(STREETS)))
                    ).alias("address"),
        pick(CITIES, draw("city", len(CITIES))).alias("city"),
        pick(STATES, draw("state", len(STATES))).alias("state"),
        F.lpad(draw("zip", 100_000).cast("string"), 5, "0").alias("zip_code"),
        pick(INSURERS, draw("insurer", len(INSURERS))).alias("insurance_provider"),
    )


def generate_providers(spark: SparkSession, provider_ids: DataFrame | int = 40, *, seed: int = 42) -> DataFrame:
    """Provider roster with specialty, department and a 10-digit NPI.

    Given a count n the ids are PROV001..; given a DataFrame with provider_id
    the roster keeps those ids and draws each row's attributes from its id.
    """
    if isinstance(provider_ids, int):
        key = F.col("id") + 1
        ids = spark.range(provider_ids).select(F.format_string("PROV%03d", key).alias("provider_id"), key.alias("_k"))
    else:
        ids = provider_ids.select("provider_id", F.col("provider_id").alias("_k"))
    key = F.col("_k")
    return ids.select(
        "provider_id",
        pick(FIRST_NAMES, keyed_index(seed, "first", len(FIRST_NAMES), key)).alias("first_name"),
        pick(LAST_NAMES, keyed_index(seed, "last", len(LAST_NAMES), key)).alias("last_name"),
        pick(SPECIALTIES, keyed_index(seed, "specialty", len(SPECIALTIES), key)).alias("specialty"),
        pick(DEPARTMENTS, keyed_index(seed, "department", len(DEPARTMENTS), key)).alias("department"),
        F.lpad(F.floor(keyed_uniform(seed, "npi", key) * 1e10).cast("long").cast("string"), 10, "0")
        .alias("npi_number"),
    )


def generate_encounters(patients: DataFrame, *, seed: int = 42, as_of: str = "2026-01-01",
                        providers: int = 40) -> DataFrame:
    """Stays per patient: 15% get 4-8, the rest 0-3; admitted within the 730 days
    before ``as_of`` and 0-14 days long. encounter_id runs 1..N in (patient,
    stay number) order. No defects are planted here."""
    pid = F.col("patient_id")
    heavy = keyed_uniform(seed, "heavy", pid) < 0.15
    m = F.when(heavy, 4 + keyed_index(seed, "many", 5, pid)).otherwise(keyed_index(seed, "few", 4, pid))
    per = patients.select("patient_id").distinct().withColumn("_m", m).filter(F.col("_m") > 0)
    stays = per.select(pid, F.explode(F.sequence(F.lit(1), F.col("_m"))).alias("_k"))

    def draw(tag, n):
        return keyed_index(seed, tag, n, pid, F.col("_k"))

    admit = F.date_sub(F.lit(as_of).cast("date"), 1 + draw("admit", 730))
    rows = stays.select(
        pid, "_k", admit.alias("_admit"), draw("los", 15).alias("_los"),
        pick(ADMISSION_TYPES, draw("type", len(ADMISSION_TYPES))).alias("admission_type"),
        pick(DISCHARGE_DISPOSITIONS, draw("disposition", len(DISCHARGE_DISPOSITIONS))).alias(
            "discharge_disposition"),
        F.format_string("PROV%03d", 1 + draw("provider", providers)).alias("attending_provider_id"),
    )
    numbered = with_dense_ids(rows, "encounter_id", ["patient_id", "_k"])
    return numbered.select(
        "encounter_id", "patient_id",
        F.date_format("_admit", "yyyy-MM-dd").alias("admission_date"),
        F.date_format(F.date_add("_admit", F.col("_los")), "yyyy-MM-dd").alias("discharge_date"),
        "admission_type", "discharge_disposition", "attending_provider_id",
    )


def generate_diagnoses(encounters: DataFrame, *, seed: int = 42, skip_rate: float = 0.04) -> DataFrame:
    """1-3 distinct codes per encounter row (none for ``skip_rate`` of rows); the
    first is primary. Copies of a re-sent stay draw separately."""
    rows = with_copy_numbers(encounters.select("encounter_id", *[c for c in encounters.columns
                                                                 if c != "encounter_id"]))
    # the row's values and copy number are hashed once; every draw is keyed on that hash
    hashed = rows.select("encounter_id", "_copy", F.xxhash64(*[F.col(c) for c in rows.columns]).alias("_row"))
    key = F.col("_row")
    kept = hashed.filter(keyed_uniform(seed, "no_diagnosis", key) >= skip_rate)
    k = 1 + keyed_index(seed, "n_codes", 3, key)
    draws = F.array(*[F.struct(keyed_uniform(seed, f"code{i}", key).alias("u"), F.lit(i).alias("i"))
                      for i in range(len(ICD10_CODES))])
    exploded = kept.select("encounter_id", "_row", "_copy",
                           F.posexplode(F.slice(F.array_sort(draws), 1, k)).alias("_pos", "_c"))
    numbered = with_dense_ids(exploded, "diagnosis_id", ["encounter_id", "_row", "_copy", "_pos"])
    idx = F.col("_c.i")
    return numbered.select(
        "diagnosis_id", "encounter_id",
        pick(tuple(c for c, _ in ICD10_CODES), idx).alias("icd10_code"),
        pick(tuple(d for _, d in ICD10_CODES), idx).alias("description"),
        F.when(F.col("_pos") == 0, "true").otherwise("false").alias("is_primary"),
    )


def _cents(x: Column) -> Column:
    return F.round(x, 2).cast("decimal(12,2)")


def generate_claims(encounters: DataFrame, *, seed: int = 42, skip_rate: float = 0.05) -> DataFrame:
    """One claim per encounter row (none for ``skip_rate``), following the payer
    rules: Denied pays 0, Pending has no amounts, otherwise allowed is 50-90% of
    billed and paid 80-100% (Paid) or 20-70% (Partially Paid) of allowed."""
    rows = with_copy_numbers(encounters.select("encounter_id", *[c for c in encounters.columns
                                                                 if c != "encounter_id"]))
    # the row's values and copy number are hashed once; every draw is keyed on that hash
    hashed = rows.select("encounter_id", "patient_id", "_copy",
                         F.xxhash64(*[F.col(c) for c in rows.columns]).alias("_row"))
    key = F.col("_row")
    kept = hashed.filter(keyed_uniform(seed, "no_claim", key) >= skip_rate)
    billed = _cents(F.lit(500) + keyed_index(seed, "billed", 4_450_001, key) / F.lit(100))
    status = pick(CLAIM_STATUSES, keyed_index(seed, "status", len(CLAIM_STATUSES), key))
    drawn = kept.select(
        "encounter_id", "patient_id", "_row", "_copy", billed.alias("billed_amount"),
        status.alias("claim_status"),
        pick(INSURERS, keyed_index(seed, "insurer", len(INSURERS), key)).alias("insurance_provider"),
        keyed_uniform(seed, "allowed", key).alias("_ua"), keyed_uniform(seed, "paid", key).alias("_up"),
    )
    allowed_settled = _cents(F.col("billed_amount") * (0.5 + 0.4 * F.col("_ua")))
    st = F.col("claim_status")
    allowed = (F.when(st == "Denied", F.lit(0).cast("decimal(12,2)")).when(st == "Pending", F.lit(None))
               .otherwise(allowed_settled))
    paid_share = F.when(st == "Paid", 0.8 + 0.2 * F.col("_up")).otherwise(0.2 + 0.5 * F.col("_up"))
    paid = (F.when(st == "Denied", F.lit(0).cast("decimal(12,2)")).when(st == "Pending", F.lit(None))
            .otherwise(_cents(allowed_settled * paid_share)))
    numbered = with_dense_ids(drawn.select("*", allowed.alias("allowed_amount"), paid.alias("paid_amount")),
                              "claim_id", ["encounter_id", "_row", "_copy"])
    return numbered.select(
        "claim_id", "encounter_id", "patient_id", "billed_amount",
        F.col("allowed_amount").cast("decimal(12,2)"), F.col("paid_amount").cast("decimal(12,2)"),
        "claim_status", "insurance_provider")


def inject_date_drift(staged: DataFrame, *, seed: int = 42, rate: float = 0.10) -> DataFrame:
    """Admission date as text: month-first for a keyed ``rate`` share, ISO otherwise."""
    drift = keyed_uniform(seed, "date_drift", "encounter_id") < rate
    text = F.when(drift, F.date_format("admission_date", "MM/dd/yyyy")).otherwise(
        F.date_format("admission_date", "yyyy-MM-dd"))
    return staged.select("encounter_id", "admission_date", text.alias("admission_date_text"))


def inject_open_stays(staged: DataFrame, *, seed: int = 42, rate: float = 0.03) -> DataFrame:
    """Blank discharge date and disposition together on a keyed ``rate`` share."""
    open_ = keyed_uniform(seed, "open_stay", "encounter_id") < rate
    return staged.withColumns({
        "discharge_date": F.when(~open_, F.col("discharge_date")),
        "discharge_disposition": F.when(~open_, F.col("discharge_disposition")),
    })


def inject_duplicates(staged: DataFrame, *, seed: int = 42, rate: float = 0.02) -> DataFrame:
    """Append exact copies of floor(rate * N) distinct rows, chosen without
    replacement by the smallest keyed draws (ties by encounter_id).

    The draws are uniform, so about rate * N rows fall below a threshold a
    little above ``rate``. One aggregate counts all rows and the rows under a
    ladder of thresholds; only the rows under the smallest threshold that holds
    enough of them are ranked, instead of sorting every row. Every other row has
    a larger draw, so the chosen rows are exactly the smallest ones. The top of
    the ladder lies above every draw, so the selection is exact for any input.
    """
    u = keyed_uniform(seed, "duplicate", *[F.col(c) for c in staged.columns])
    drawn = staged.withColumn("_u", u)
    ladder = sorted({min(rate * f, 2.0) for f in (1.01, 1.05, 1.25, 2.0)} | {2.0})
    counts = drawn.agg(F.count(F.lit(1)).alias("n"),
                       *[F.count_if(F.col("_u") < t).alias(f"c{i}") for i, t in enumerate(ladder)]).first()
    copies = int(counts["n"] * Decimal(str(rate)))
    if copies == 0:
        return staged
    cut = next(t for i, t in enumerate(ladder) if counts[f"c{i}"] >= copies)
    ranked = with_dense_ids(drawn.filter(F.col("_u") < cut), "_rank", ["_u", "encounter_id"])
    chosen = ranked.filter(F.col("_rank") <= copies)
    return staged.unionByName(chosen.select(*staged.columns))


def shuffle_rows(df: DataFrame, *, seed: int = 42) -> DataFrame:
    """The same rows in a keyed random order, with ``position`` 1..N."""
    numbered = with_copy_numbers(df)
    u = keyed_uniform(seed, "shuffle", *[F.col(c) for c in numbered.columns])
    ordered = with_dense_ids(numbered.withColumn("_u", u).withColumn("_h", F.xxhash64(*df.columns)),
                             "position", ["_u", "_h", "_copy"])
    return ordered.select(*df.columns, "position")


def drop_at_random(df: DataFrame, *, seed: int = 42, rate: float = 0.04) -> DataFrame:
    """Drop a keyed ``rate`` share of rows; copies of a row fall independently."""
    numbered = with_copy_numbers(df)
    keep = keyed_uniform(seed, f"drop:{rate}", *[F.col(c) for c in numbered.columns]) >= rate
    return numbered.filter(keep).select(*df.columns)


def dense_ids(staged: DataFrame) -> DataFrame:
    """Row number 1..N in (admission_date NULL first, encounter_id) order."""
    return with_dense_ids(staged.select("encounter_id", "admission_date"), "row_id",
                          ["admission_date", "encounter_id"])
