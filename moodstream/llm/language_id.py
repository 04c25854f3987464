"""The language of a text, by which language's examples compress it best.

Each language has a raw-content dictionary of text pieces for zstandard. A text is
compressed with every one of them; the smallest result names the language. Where
the next one is hardly larger, the text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.inputs import read_table, texts

UNKNOWN = "und"
HAS_LETTER = r"\p{L}"


def example_pieces(labelled: DataFrame, pieces: int = 64, piece_chars: int = 400) -> dict[str, bytes]:
    """Up to ``pieces`` different pieces of ``piece_chars`` characters of each language's texts, as one dictionary.

    ``labelled`` has ``text`` and ``lang``. Each text offers one piece; its place in the text, and
    which pieces are drawn, depend on hashes of the text alone. Pieces are lower-cased.
    """
    spare = F.greatest(F.char_length("text") - piece_chars, F.lit(0)) + 1
    piece = F.lower(F.substr("text", (F.pmod(F.xxhash64("text"), spare) + 1).cast("int"), F.lit(piece_chars)))
    offered = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)).select("lang", piece.alias("piece")).distinct()
    drawn = offered.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece"))).where(F.col("place") <= pieces)
    joined = drawn.groupBy("lang").agg(F.array_join(F.array_sort(F.collect_list("piece")), "\n").alias("pieces"))
    return {r.lang: r.pieces.encode() for r in joined.collect()}


def identify_languages(docs: DataFrame, examples: dict[str, bytes], min_margin: float = 0.02, level: int = 6, block_bytes: int = 4096) -> DataFrame:
    """doc_id, lang_pred, score and rejected, one row per row of ``docs``.

    ``score`` (0 to 1) is the share by which the smallest size is below the next one, and
    ``rejected`` marks scores under ``min_margin``. Texts are lower-cased and compressed whole, in blocks of
    ``block_bytes``, so that the end of a long text is measured by the examples too and not by its
    own beginning. Null texts and those without a letter get ``und`` and score 0, as do all
    texts if there are no examples; with examples of one language only, the score is 1. Equal
    sizes go to the first language by name. Only ``doc_id`` and ``text`` are used; rows with
    repeated ids stay apart.
    """
    docs = texts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(sorted(examples.items()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for lang, content in shared.value:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level)
            compressors.append((lang, zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)))
        for batch in batches:
            langs, scores = [], []
            for text, readable in zip(batch.column("text").to_pylist(), batch.column("readable").to_pylist()):
                lang, score = UNKNOWN, 0.0
                if readable and compressors:
                    data = text.encode()
                    blocks = [data[k:k + block_bytes] for k in range(0, len(data), block_bytes)]
                    sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in compressors)
                    lang = sizes[0][1]
                    score = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
                langs.append(lang)
                scores.append(score)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    prepared = docs.select("doc_id", F.lower("text").alias("text"), F.col("text").rlike(HAS_LETTER).alias("readable"))
    found = prepared.mapInArrow(compare, f"doc_id {id_type}, lang_pred string, score double")
    return found.withColumn("rejected", F.col("score") < min_margin)


def learn_and_identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """The languages of all ``docs``, learnt from the column ``lang`` of those outside ``held_out`` (a condition on doc_id)."""
    examples = example_pieces(docs.where(~held_out).select("text", "lang"))
    found = identify_languages(docs, examples)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt without a quarter of them."""
    return learn_and_identify(read_table(spark, tables_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
