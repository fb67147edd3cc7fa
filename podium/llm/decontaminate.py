"""Find benchmark passages in documents by winnowing.

A passage is a run of ``WINDOW_WORDS`` consecutive words of a benchmark item. Each text
is turned into hashes of ``GRAM_WORDS``-word grams, of which only the smallest in every
``WINDOW_WORDS``-word stretch is kept as a fingerprint. Equal stretches keep equal
fingerprints, so joining the fingerprints of documents and benchmark finds every place
where a passage can stand. Each hit is then extended to the whole window around it, and the
windows are joined with the passages. A fingerprint that many passages share is looked up
once, so a popular phrase multiplies no rows.

A fingerprint packs the upper hash bits with the gram's place in the text, so that all
steps stay cheap array expressions. Items shorter than a window are one passage of their
own length; documents get fingerprints of every such length that the benchmark holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import ascii_words, bound
from podium.session import written

WINDOW_WORDS = 10
GRAM_WORDS = 4
_PLACE_BITS = 20
_PLACES = 1 << _PLACE_BITS


def _merged(rows: DataFrame, column: str, distance: int, merge) -> DataFrame:
    """Merge each element of an array column with the one ``distance`` places on. Every
    step is a column of its own, so that arrays used twice are computed once."""
    values = F.col(column)
    return rows.withColumn(column, F.zip_with(values, F.slice(values, distance + 1, F.size(values)), merge))


def with_gram_codes(rows: DataFrame, words: str, out: str) -> DataFrame:
    """Add ``out``: one code per four-word gram of the array ``words``, made of the upper
    bits of the gram's hash and its place."""
    rows = rows.withColumn(out, F.transform(words, lambda w: F.xxhash64(w)))
    for distance in (1, 2):
        rows = _merged(rows, out, distance, lambda a, b: F.xxhash64(a, b))
    return rows.withColumn(
        out,
        F.transform(out, lambda h, i: h.bitwiseAND(F.lit(-_PLACES)).bitwiseOR(i.cast("long") % _PLACES)),
    )


def with_window_minima(rows: DataFrame, codes: str) -> DataFrame:
    """Replace each code by the smallest of it and the six after it, the grams of one
    window, and keep every result once."""
    for distance in (1, 2, 3):
        rows = _merged(rows, codes, distance, lambda a, b: F.least(a, b))
    return rows.withColumn(codes, F.array_distinct(codes))


def short_codes(words: Column, length: int) -> Column:
    """One code per run of ``length`` words, all of them kept."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    starts = F.coalesce(starts, F.array().cast("array<int>"))

    def code(own: Column, i: Column) -> Column:
        hashed = F.xxhash64(F.lit(length), F.slice(own, i + 1, length))
        return hashed.bitwiseAND(F.lit(-_PLACES)).bitwiseOR(i.cast("long") % _PLACES)

    return bound(words, lambda own: F.transform(starts, lambda i: code(own, i)))


def gram_hash(code: Column) -> Column:
    return F.shiftright(code, _PLACE_BITS)


def passages(benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """Distinct passages: their words in ``passage`` and the ``items`` that hold them."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), ascii_words(F.col(text)).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW_WORDS + 1, F.lit(1)))
    return (
        items.where(F.size("w") > 0)
        .select("item", "w", F.explode(starts).alias("start"))
        .select("item", F.expr(f"slice(w, start, {WINDOW_WORDS})").alias("passage"))
        .groupBy("passage")
        .agg(F.collect_set("item").alias("items"))
    )


def passage_prints(known: DataFrame) -> DataFrame:
    """Fingerprints of the passages: ``hash``, the gram's ``offset`` in the passage and the
    passage's ``words``, each combination once however many passages have it."""
    size = F.size("passage")
    # Every gram that ties for the smallest hash counts, whichever the document keeps.
    smallest = bound(F.array_min("codes"), lambda low: F.filter("codes", lambda c: gram_hash(c) == gram_hash(low)))
    whole = (
        with_gram_codes(known.where(size == WINDOW_WORDS), "passage", "codes")
        .withColumn("codes", F.slice("codes", 1, WINDOW_WORDS - GRAM_WORDS + 1))
        .withColumn("codes", smallest)
    )
    short = known.where(size < WINDOW_WORDS).withColumn(
        "codes",
        F.array(F.xxhash64(size, F.col("passage")).bitwiseAND(F.lit(-_PLACES))),
    )
    return (
        whole.unionByName(short)
        .select(size.alias("words"), F.explode("codes").alias("code"))
        .select(gram_hash(F.col("code")).alias("hash"), F.pmod("code", F.lit(_PLACES)).cast("int").alias("offset"), "words")
        .distinct()
    )


def candidate_windows(prints: DataFrame, known: DataFrame) -> DataFrame:
    """Windows of documents (``doc``, ``start``, ``words``) that may be one of the passages
    ``known``. ``prints`` has the ``codes`` of each document (``doc``) of ``n`` words."""
    place = F.pmod("code", F.lit(_PLACES)).cast("int")
    return (
        prints.select("doc", "n", F.explode("codes").alias("code"))
        .select("doc", "n", place.alias("place"), gram_hash(F.col("code")).alias("hash"))
        .join(passage_prints(known), "hash")
        .where(F.col("place") < F.col("n"))
        # In a text of over a million words a place stands for several.
        .select("doc", F.explode(F.sequence("place", F.col("n") - 1, F.lit(_PLACES))).alias("at"), "offset", "words")
        .where(F.col("at") >= F.col("offset"))
        .select("doc", (F.col("at") - F.col("offset")).alias("start"), "words")
        .distinct()
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                  benchmark_text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_hit`` (words inside any benchmark
    passage) and ``items`` (sorted ids, as strings, of the items those passages are from).

    NULL and empty texts have no words and no hits, as do all texts when the benchmark is
    empty. Items without an id mark words but are not listed. Rows that share a key
    (NULL included) are one document: each text is compared by itself, and the largest
    counts and all items are reported. Other columns are not looked at.
    """
    known = written(passages(benchmark, benchmark_text, item), "passages")
    size = F.size("passage")
    lengths = known.where(size < WINDOW_WORDS).select(size).distinct().collect()  # at most nine
    words = docs.select(F.col(key).alias("doc"), ascii_words(F.col(text)).alias("w"))
    coded = with_window_minima(with_gram_codes(words, "w", "codes"), "codes")
    short = [short_codes(F.col("w"), n) for (n,) in sorted(lengths)]
    prints = written(
        coded.select("doc", F.size("w").alias("n"), F.concat("codes", *short).alias("codes")), "fingerprints"
    )
    windows = candidate_windows(prints, known).groupBy("doc").agg(F.collect_list(F.struct("start", "words")).alias("windows"))
    windows = written(windows, "candidates")
    cut = bound(
        ascii_words(F.col("text")),
        lambda w: F.transform(
            "windows", lambda c: F.struct(c["start"].alias("start"), F.slice(w, c["start"] + 1, c["words"]).alias("passage"))
        ),
    )
    same = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        # Merged at any size, so that time and disk grow evenly with the documents.
        .join(windows.hint("merge"), F.col("key").eqNullSafe(F.col("doc")))
        .select("doc", F.xxhash64("text").alias("version"), F.inline(cut))
        .join(known, "passage")
    )
    places = F.flatten(F.collect_list(F.sequence("start", F.col("start") + size - 1)))
    found = (
        same.groupBy("doc", "version")
        .agg(F.size(F.array_distinct(places)).alias("n_hit"), F.flatten(F.collect_set("items")).alias("items"))
        .groupBy("doc")
        .agg(F.max("n_hit").alias("n_hit"), F.flatten(F.collect_set("items")).alias("items"))
    )
    sizes = prints.groupBy(F.col("doc").alias(key)).agg(F.max("n").alias("n_words"))
    none = F.array().cast("array<string>")
    return sizes.join(found, F.col(key).eqNullSafe(F.col("doc")), "left").select(
        key,
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.coalesce("items", none))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` without any benchmark passage, all columns kept."""
    report = find_passages(docs, benchmark, text, key)
    leaked = written(report.where("n_hit > 0").select(F.col(key).alias("_leaked")), "leaked")
    return docs.join(leaked, docs[key].eqNullSafe(leaked["_leaked"]), "left_anti")
