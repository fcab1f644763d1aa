"""Document fingerprints that follow edit distance: Order MinHash.

A text's k-mers (pairs of neighbouring words) are numbered by occurrence, so that
a repeated k-mer counts as often as it appears, and hashed.  The hashes fall into
bins, and each bin selects two k-mers, the one with the least and the one with the
greatest hash; the pair is put in text order and hashed to one signature value.
Two texts agree in a value if they share both k-mers and their order, so moving
text around lowers the likeness as deleting it does.

Everything is DataFrame functions, compiled by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 64
POSITION_BITS = 24
BUCKETS_PER_PARTITION = 8


def fingerprints(texts: DataFrame, keys: list[str], notes: str | None = None, n_notes: int = 0) -> DataFrame:
    """``keys`` and ``fingerprint`` per row of ``keys, text``: up to ``BINS`` numbers, each a bin with its value.

    K-mers are pairs of neighbouring words between white space; the last word
    forms one on its own, so every text has at least one, the empty text too.
    Null counts as empty.  Rows with equal keys are read as parts of one text,
    so keys should be unique.  If ``texts`` is already partitioned by one of the
    keys, nothing is shuffled.

    ``notes`` may name an array of ``n_notes`` longs to pass on.  They travel as
    leading elements of the text, in rows as narrow as those of the k-mers.
    """
    words = F.split(F.coalesce("text", F.lit("")), r"\s+")
    pairs = F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", 2, F.greatest(F.size("_w"), F.lit(1))).alias("b"))
    kmers = F.transform(pairs, lambda p: F.xxhash64(p["a"], p["b"]))
    items = F.concat(F.col(notes), kmers) if notes else kmers
    rows = texts.select(*keys, *([notes] if notes else []), words.alias("_w")).select(*keys, F.posexplode(items).alias("_pos", "_item"))
    seen = Window.partitionBy(*keys, "_item").orderBy("_pos")
    x = F.xxhash64("_item", F.row_number().over(seen))
    hashed = rows.select(*keys, "_pos", "_item", x.alias("_x"))
    low = (1 << POSITION_BITS) - 1
    # High bits: the hash; low bits: the position, which travels with it through min and max.
    drawn = F.col("_x").bitwiseAND(F.lit(~low)).bitwiseOR(F.col("_pos").cast("long").bitwiseAND(F.lit(low)))
    is_note = F.col("_pos") < n_notes
    ends = (
        hashed.select(
            *keys,
            F.when(is_note, F.col("_pos") - n_notes).otherwise(F.col("_x").bitwiseAND(F.lit(BINS - 1)).cast("int")).alias("_bin"),
            F.when(is_note, F.col("_item")).otherwise(drawn).alias("_h"),
        )
        .groupBy(*keys, "_bin")
        .agg(F.min("_h").alias("_least"), F.max("_h").alias("_most"))
    )
    a, b = F.col("_least"), F.col("_most")
    in_order = a.bitwiseAND(F.lit(low)) <= b.bitwiseAND(F.lit(low))
    a, b = F.shiftright(a, POSITION_BITS), F.shiftright(b, POSITION_BITS)
    value = F.when(in_order, F.hash(a, b)).otherwise(F.hash(b, a)).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    value = F.shiftleft(F.col("_bin").cast("long"), 32).bitwiseOR(value)
    values = ends.select(*keys, F.when(F.col("_bin") >= 0, value).alias("_value"), F.when(F.col("_bin") < 0, F.struct("_bin", "_least")).alias("_note"))
    found = values.groupBy(*keys).agg(F.sort_array(F.collect_list("_value")).alias("fingerprint"), F.sort_array(F.collect_list("_note"))["_least"].alias("_notes"))
    return found.select(*keys, "fingerprint", *([F.col("_notes").alias(notes)] if notes else []))


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree, of those in use."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, ten per value."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 10, "0")), ""))


def in_order_of_id(docs: DataFrame) -> DataFrame:
    """``bucket, at, extra, doc_id, text, next_text``: all documents in buckets of neighbouring ids.

    ``next_text`` is the text of the next document by id; after the last comes
    the first.  Bucket bounds are ids at approximate quantiles, so only as many
    ids as there are buckets reach the driver, and texts are shuffled once.  The
    first document of each bucket also stands at the end of the one before,
    marked ``extra``.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = [i / buckets for i in range(1, buckets)]
    first, found = docs.select(F.min("doc_id"), F.percentile_approx("doc_id", at, 10 * buckets)).first()
    bounds = sorted({x for x in found or [] if x > first})
    step = max(1, round(len(bounds) ** 0.5))
    rows = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    doc_id = F.col("doc_id")
    if rows:
        # How many bounds lie at or below the id: first by rows of bounds, then within the row.
        above = F.size(F.filter(F.lit([r[0] for r in rows]), lambda x: x <= doc_id))
        row = F.get(F.array(*[F.lit(r) for r in rows]), above - 1)
        bucket = F.when(above > 0, (above - 1) * step + F.size(F.filter(row, lambda x: x <= doc_id))).otherwise(0)
        leads = F.array_contains(row, doc_id)
    else:
        bucket, leads = F.lit(0), F.lit(False)
    places = F.array(
        F.struct(bucket.alias("bucket"), F.lit(False).alias("extra")),
        F.when(leads, F.struct((bucket - 1).alias("bucket"), F.lit(True).alias("extra"))),
        F.when(doc_id == F.lit(first), F.struct(F.lit(len(bounds)).alias("bucket"), F.lit(True).alias("extra"))),
    )
    placed = docs.select(doc_id, F.coalesce("text", F.lit("")).alias("text"), F.inline(F.filter(places, lambda p: p.isNotNull())))
    order = Window.partitionBy("bucket").orderBy("extra", "doc_id", "text")
    return placed.select(
        "bucket", F.row_number().over(order).alias("at"), "extra", "doc_id", "text", F.lead("text").over(order).alias("next_text")
    )


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare.

    The edited copy has its last half (rounded down) replaced by as many
    characters from the start of the next document by id.  Columns: ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two are the likeness to the edited copy and to the
    next document.

    Null texts count as empty; a single document is its own neighbour; repeated
    rows are neighbours of each other.  An empty table gives an empty result.
    """
    ordered = in_order_of_id(docs)
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 2).cast("int")), F.substring("next_text", F.lit(1), F.floor(n / 2).cast("int")))
    own = ~F.col("extra")
    digest = F.sha2(F.col("edited"), 256)
    parts = [F.conv(F.substring(digest, 1 + 16 * i, 16), 16, -10).cast("long") for i in range(4)]
    facts, none = F.array("doc_id", n.cast("long"), *parts), F.array(*[F.lit(-1).cast("long")] * 6)
    both = F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("text"), F.when(own, facts).otherwise(none).alias("facts")),
        F.when(own, F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"), none.alias("facts"))),
    )
    versions = ordered.withColumn("edited", edited).select("bucket", "at", F.inline(F.filter(both, lambda v: v.isNotNull())))
    prints = fingerprints(versions, ["bucket", "at", "version"], "facts", 6)
    order = Window.partitionBy("bucket").orderBy("at", "version")
    near = prints.select(
        "version", "facts", "fingerprint", F.lead("fingerprint", 1).over(order).alias("edited"), F.lead("fingerprint", 2).over(order).alias("next")
    ).where("version = 0 AND facts[1] >= 0")
    return near.select(
        F.col("facts")[0].alias("doc_id"), F.col("facts")[1].alias("n_chars"),
        F.lower(F.concat(*[F.lpad(F.hex(F.col("facts")[2 + i]), 16, "0") for i in range(4)])).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
