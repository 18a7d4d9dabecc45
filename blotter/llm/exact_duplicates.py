"""Groups of documents with identical texts, found by naming blocks of text.

Each text is cut into fixed-size blocks. Equal blocks at the same place of
equally long texts get one integer name; then adjacent names are paired and
the pairs are named the same way, until each text has a single name. Two texts
share that name exactly when they are equal: no step relies on a hash being
free of collisions. Everything runs on built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import possibly_among, without, written
from blotter.sources.tables import read_table

BLOCK_BYTES = 4096

#: A document within a job: its id, and a checksum that tells rows apart which repeat an id with another text.
DOCUMENT = ["doc_id", "checksum"]


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace the columns ``content`` by a name shared by rows equal in size, place and content.

    The name is the least id among those rows, with the least checksum in case
    ids repeat. Only content that occurs more than once is sent back to rows
    that may hold it; the count is summed up before the shuffle, and that join
    has a plain shuffle on both sides, so adaptive execution can split a
    frequent content.
    """
    keys = ["n_bytes", "place", *content]
    repeated = written(
        rows.groupBy(*keys)
        .agg(F.min("doc_id").alias("low_id"), F.min("checksum").alias("low_sum"), F.count("*").alias("rows"))
        .where("rows > 1").drop("rows"), "repeated")
    place = [*DOCUMENT, "n_bytes", "place"]
    maybe, unique = possibly_among(rows, F.xxhash64(*keys), repeated, F.xxhash64(*keys))
    named = maybe.join(repeated, keys, "left").select(
        *place, F.when(F.col("low_sum").isNull(), F.col("doc_id")).otherwise(F.col("low_id")).alias("name"),
        F.coalesce("low_sum", "checksum").alias("name_sum"))
    return named.unionByName(unique.select(*place, F.col("doc_id").alias("name"), F.col("checksum").alias("name_sum")))


def _blocks(docs: DataFrame) -> DataFrame:
    last = F.greatest(F.ceil(F.col("n_bytes") / BLOCK_BYTES) - 1, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0).cast("long"), last),
                      lambda i: F.substring("raw", (i * BLOCK_BYTES + 1).cast("int"), F.lit(BLOCK_BYTES)))
    return (docs.withColumn("raw", F.col("text").cast("binary"))
            .withColumn("n_bytes", F.octet_length("text").cast("long"))
            .select(*DOCUMENT, "n_bytes", F.posexplode(cut).alias("place", "block")))


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(content).alias("checksum"),
                       content.alias("text"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document, the one that stays of all documents with the same text.

    Texts are compared as they are; a null text counts as empty. Returns
    ``doc_id``, ``checksum`` (of the text), ``keep_id`` (the largest id among
    equal texts), ``group_size`` and ``kept``. Rows that repeat both id and
    text are one document. A null id takes part and stays only if no document
    with the same text has an id. An empty table gives an empty result; other
    columns of ``docs`` are not touched.
    """
    names = written(_named(_blocks(_keyed(docs, doc_id, text)), ["block"]).distinct(), "names")
    longest = names.agg(F.max("n_bytes")).first()[0] or 0
    whole, covered = [], BLOCK_BYTES
    while covered < longest:
        whole.append(names.where(F.col("n_bytes") <= covered))
        even = F.col("place") % 2 == 0
        # Equally long texts have equally many names, so a missing right half is missing in all of them.
        pairs = (names.where(F.col("n_bytes") > covered)
                 .groupBy(*DOCUMENT, "n_bytes", F.expr("cast(place div 2 as int)").alias("place"))
                 .agg(*(F.coalesce(F.max(F.when(side, F.col(c))), F.lit(0)).alias(f"{at}_{c}")
                        for at, side in (("left", even), ("right", ~even)) for c in ("name", "name_sum"))))
        names = written(_named(pairs, ["left_name", "left_name_sum", "right_name", "right_name_sum"]), "names")
        covered *= 2
    whole.append(names)
    texts = reduce(DataFrame.unionByName, whole)

    identity = ["n_bytes", "name", "name_sum"]
    groups = written(texts.groupBy(*identity).agg(F.max("doc_id").alias("last_id"), F.count("*").alias("rows"))
                     .where("rows > 1"), "groups")
    same = reduce(lambda a, b: a & b, (texts[c].eqNullSafe(groups[c]) for c in identity))
    return (texts.join(groups, same, "left")
            .select(*DOCUMENT, F.coalesce("last_id", "doc_id").alias("keep_id"),
                    F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts; rows sharing an id and text stay or go together."""
    dropped = exact_duplicates(docs, doc_id, text).where(~F.col("kept"))
    own_sum = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))
    return without(docs, F.struct(docs[doc_id].cast("long").alias("doc_id"), own_sum.alias("checksum")),
                   dropped, F.struct(*DOCUMENT))


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among the documents, with the SHA-256 of each text."""
    docs = read_table(spark, data_dir, "documents")
    digests = _keyed(docs, "doc_id", "text").select(
        F.col("doc_id").alias("own_id"), F.col("checksum").alias("own_sum"), F.sha2("text", 256).alias("text_sha256"))
    found = exact_duplicates(docs)
    return (found.join(digests.distinct(), found["doc_id"].eqNullSafe(F.col("own_id"))
                       & (found["checksum"] == F.col("own_sum")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


#: The same result by grouping on the texts themselves.
IDENTICAL_DOCUMENTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
