"""Cleaning of exported sales lines.

A line is *kept* when it has a sale date, an amount and pack text with a digit.
Lines without a date or an amount are dropped; the remaining lines whose pack
text has no digit are quarantined with a reason.  Kept lines get their
misspelt descriptions rewritten, pieces per case parsed from the pack text,
missing piece counts imputed and an item id ``S-<n>`` in order of first
appearance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.text import first_digit_run, has_digit
from demandlab.operators.ordering import global_order

# Cleaning outcomes, in the order the rules are checked.
KEPT = "kept"
MISSING_DATE = "missing_date"
MISSING_AMOUNT = "missing_amount"
PACK_WITHOUT_DIGITS = "pack_without_digits"
OUTCOMES = (KEPT, MISSING_DATE, MISSING_AMOUNT, PACK_WITHOUT_DIGITS)


def drop_incomplete(df: DataFrame, required: Sequence[str] = ("sale_date", "amount")) -> DataFrame:
    """Rows whose ``required`` columns are all non-null; other columns are not checked."""
    return df.dropna(how="any", subset=list(required))


def cleaning_outcome(date_col: str = "sale_date", amount_col: str = "amount", pack_col: str = "pack_text") -> Column:
    """First cleaning rule a line breaks, or ``'kept'``."""
    return (
        F.when(F.col(date_col).isNull(), F.lit(MISSING_DATE))
        .when(F.col(amount_col).isNull(), F.lit(MISSING_AMOUNT))
        .when(F.coalesce(has_digit(pack_col), F.lit(False)), F.lit(KEPT))
        .otherwise(F.lit(PACK_WITHOUT_DIGITS))
    )


def is_kept(date_col: str = "sale_date", amount_col: str = "amount", pack_col: str = "pack_text") -> Column:
    """Predicate for lines that cleaning keeps (pushed down as far as the scan allows)."""
    return F.col(date_col).isNotNull() & F.col(amount_col).isNotNull() & F.coalesce(has_digit(pack_col), F.lit(False))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that cleaning drops or quarantines, all columns unchanged, plus ``reason``."""
    return lines.withColumn("reason", cleaning_outcome()).where(F.col("reason") != F.lit(KEPT))


def line_quality_report(lines: DataFrame) -> DataFrame:
    """Rows and share per cleaning outcome; every outcome is listed, 0 when absent."""
    outcome = cleaning_outcome()
    counts = lines.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(outcome == F.lit(o)).alias(o) for o in OUTCOMES],
    )
    stacked = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.select(
        F.col("_total"), F.expr(f"stack({len(OUTCOMES)}, {stacked}) as (outcome, rows)")
    ).select(
        "outcome",
        F.col("rows").cast("long").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.col("_total").cast("double")).alias("share"),
    )


def apply_aliases(df: DataFrame, aliases: DataFrame, col: str = "item_desc") -> DataFrame:
    """Replace ``col`` by the canonical name where it equals an alias exactly (one step, no chains).

    The alias table is a small dimension: the planner broadcasts it when its
    measured size is below the broadcast threshold and shuffles otherwise.
    """
    lookup = aliases.select(F.col("alias_desc").alias("_alias"), F.col("item_desc").alias("_canonical"))
    cols = [F.coalesce(F.col("_canonical"), F.col(col)).alias(col) if c == col else F.col(c) for c in df.columns]
    return df.join(lookup, F.col(col) == F.col("_alias"), "left").select(*cols)


def parse_pack_size(df: DataFrame, pack_col: str = "pack_text", out: str = "pcs_per_case") -> DataFrame:
    """Add pieces per case: the first run of digits of the pack text ('8X36' -> 8)."""
    return df.withColumn(out, first_digit_run(pack_col))


def pack_sizes(lines: DataFrame, pack_col: str = "pack_text") -> DataFrame:
    """One row per distinct non-null pack text with its parsed pieces per case."""
    return (
        lines.select(pack_col)
        .where(F.col(pack_col).isNotNull())
        .distinct()
        .withColumn("pcs_per_case", first_digit_run(pack_col))
    )


def impute_pieces(df: DataFrame, out: str = "n_piece") -> DataFrame:
    """``out`` = n_piece when typed (even 0 or negative), else pcs_per_case * n_case."""
    return df.withColumn(out, F.coalesce(F.col("n_piece"), F.col("pcs_per_case") * F.col("n_case")))


def kept_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Kept lines with aliases applied, pack size parsed and pieces imputed (no item id yet)."""
    kept = lines.where(is_kept())
    kept = apply_aliases(kept, aliases)
    kept = parse_pack_size(kept)
    return impute_pieces(kept)


def line_order_key() -> Column:
    """Number that orders lines by ``(line_id, loaded_at)``, so that a hash aggregate can find the first.

    ``loaded_at`` counts as microseconds since 1970, read from its fields: no time zone takes part.
    """
    at = F.col("loaded_at")
    seconds = F.unix_date(at.cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    micros = seconds * 1000000 + (F.expr("extract(SECOND FROM loaded_at)") * 1000000).cast("long")
    return (F.col("line_id").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") + micros).cast("decimal(38,0)")


def item_dictionary(kept: DataFrame) -> DataFrame:
    """``(item_desc, item)``: descriptions numbered from 1 in order of their first row.

    The first row per description is found by a partial aggregate (one row per
    description leaves each map task), then numbered by a range-partitioned global order.
    A null description is one item.
    """
    return number_descriptions(kept.groupBy("item_desc").agg(F.min(line_order_key()).alias("_first")))


def number_descriptions(firsts: DataFrame) -> DataFrame:
    """Number one row per description (with the order key ``_first`` of its first line) as ``S-1, S-2, ...``."""
    ordered = global_order(firsts, [F.col("_first"), F.col("item_desc")], rank_col="_n")
    return ordered.select("item_desc", F.concat(F.lit("S-"), F.col("_n").cast("string")).alias("item"))


def encode_items(df: DataFrame, dictionary: DataFrame, desc_col: str = "item_desc") -> DataFrame:
    """Attach ``item`` to every row by an exact, null-safe lookup of its description.

    The dictionary has one row per item.  Adaptive execution broadcasts it when
    its measured size is small; otherwise the join shuffles and the partition of
    a hot description is split by skew handling.
    """
    d = dictionary.select(F.col(desc_col).alias("_dict_desc"), "item")
    return df.join(d, F.col(desc_col).eqNullSafe(F.col("_dict_desc")), "left").drop("_dict_desc")


CLEAN_COLUMNS = (
    "line_id",
    "loaded_at",
    "sale_date",
    "item_desc",
    "n_case",
    "n_piece",
    "amount",
    "department",
    "pcs_per_case",
    "item",
)


def clean_lines(lines: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean_lines, item_dictionary)`` for exported sales lines."""
    kept = kept_lines(lines, aliases)
    dictionary = item_dictionary(kept)
    clean = encode_items(kept, dictionary).select(*CLEAN_COLUMNS)
    return clean, dictionary


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of sales tables from several sources, matching columns by name."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def item_frequencies(lines: DataFrame, desc_col: str = "item_desc") -> DataFrame:
    """Rows per description as written, among complete lines; most frequent first."""
    counts = (
        drop_incomplete(lines)
        .where(F.col(desc_col).isNotNull())
        .groupBy(desc_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return global_order(counts, [F.col("n").desc(), F.col(desc_col)]).select(
        desc_col, "n", F.col("rank").cast("int").alias("rank")
    )


def current_lines(lines: DataFrame, key: str = "line_id", version: str = "loaded_at") -> DataFrame:
    """Latest version per line id, all columns unchanged; exact repeats collapse.

    Line ids are nearly unique, so combining before the shuffle would only sort every
    line twice; the lines are shuffled by id first and aggregated once.
    """
    others = [c for c in lines.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_latest")
    return lines.repartition(key).groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{c}").alias(c) for c in [version, *others]])


def comparable_name(name: Column) -> Column:
    """A description in upper case, with no-break spaces as blanks, single blanks and none at the ends."""
    return F.trim(F.regexp_replace(F.upper(F.replace(name, F.lit("\u00a0"), F.lit(" "))), " +", " "))


def suggest_aliases(descriptions: DataFrame) -> DataFrame:
    """``(item_desc, n, suggested_desc, suggested_n)`` for descriptions that are probably misspellings of a more frequent one.

    ``descriptions`` has ``item_desc`` (distinct, not null) and its count ``n``.  Two are alike when their
    comparable names are equal, or differ in one character while their digits agree.  The suggestion is
    the most frequent alike one, ties by name; a description without a more frequent one is left out.

    Names one character apart share the name or what is left of it without some character, so they meet
    in a join on hashes of these texts; no other pairs are formed.
    """
    rank = F.struct((-F.col("n")).alias("_minus_n"), "item_desc")
    named = descriptions.select("item_desc", "n", comparable_name(F.col("item_desc")).alias("_name"), rank.alias("_rank"))
    names = named.groupBy("_name").agg(F.min("_rank").alias("_best"))
    cut = F.transform(
        F.sequence(F.lit(0), F.length("_name")),
        lambda i: F.xxhash64(F.concat(F.substring("_name", F.lit(1), i - F.lit(1)), F.substring("_name", i + F.lit(1), F.length("_name")))),
    )
    keys = names.withColumns({"_digits": F.regexp_replace("_name", "[^0-9]", ""), "_key": F.explode(F.array_distinct(cut))})
    other = keys.select("_digits", "_key", F.col("_name").alias("_other"), F.col("_best").alias("_found"))
    near = (
        keys.join(other, ["_digits", "_key"])
        .where((F.col("_found") < F.col("_best")) & (F.levenshtein("_name", "_other", 1) == 1))
        .groupBy("_name").agg(F.min("_found").alias("_near"))
    )
    best = F.least("_best", "_near")
    return (
        named.join(names, "_name").join(near, "_name", "left").where(best < F.col("_rank"))
        .select("item_desc", "n", best["item_desc"].alias("suggested_desc"), (-best["_minus_n"]).alias("suggested_n"))
    )


def month_revisions(lines: DataFrame) -> DataFrame:
    """``(sale_month, run_date, lines, demand, amount)``: each sales month's totals as every monthly run sees them.

    Runs start at 06:00 on the first of a month.  A version of a line counts from the first run after its
    load until a later version is seen, so every version adds to one run and is taken off at another; running
    sums over the runs give the totals.  The lines are read once, however many runs there are.
    """

    def first_run(loaded: Column) -> Column:
        month = F.trunc(loaded, "month")
        seen = (F.to_date(loaded) == month) & (F.date_format(loaded, "HH:mm:ss.SSSSSS") <= "06:00:00.000000")
        return F.when(seen, month).otherwise(F.add_months(month, 1))

    kept = impute_pieces(parse_pack_size(lines.repartition("line_id").dropDuplicates(["line_id", "loaded_at"]).withColumn("_kept", is_kept())))
    version = Window.partitionBy("line_id").orderBy("loaded_at")
    lived = kept.select(
        F.trunc("sale_date", "month").alias("sale_month"), "_kept",
        F.col("n_piece").cast("decimal(28,6)").alias("demand"), "amount",
        first_run(F.col("loaded_at")).alias("_from"), first_run(F.lead("loaded_at").over(version)).alias("_to"),
    ).where("_kept")
    # A month is reported from the run after it on, with all that earlier runs have seen.
    start = F.add_months("sale_month", 1)
    step = F.explode(F.array(F.struct(F.col("_from").alias("run"), F.lit(1).alias("sign")), F.struct(F.col("_to").alias("run"), F.lit(-1).alias("sign"))))
    changes = (
        lived.select("sale_month", "demand", "amount", step.alias("_s")).where("_s.run IS NOT NULL")
        .groupBy("sale_month", F.greatest("_s.run", start).alias("run_date"))
        .agg(F.sum("_s.sign").alias("lines"), *[F.sum(F.col(c) * F.col("_s.sign")).alias(c) for c in ("demand", "amount")])
    )
    last = lines.agg(first_run(F.max("loaded_at")).alias("_last"))
    runs = F.when(start <= F.col("_last"), F.sequence(start, F.col("_last"), F.expr("interval 1 month")))
    reported = changes.select("sale_month").distinct().join(F.broadcast(last)).select("sale_month", F.explode(runs).alias("run_date"))
    so_far = Window.partitionBy("sale_month").orderBy("run_date")

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name)

    return reported.join(changes, ["sale_month", "run_date"], "left").select(
        "sale_month", "run_date", total("lines", "long"), total("demand", "double"), total("amount", "decimal(28,2)")
    )
