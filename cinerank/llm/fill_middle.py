"""Fill-in-the-middle training texts: a document's middle moves behind its end.

Each text is cut at two characters drawn from a hash of its doc_id. A compressed set of the
text's character boundaries gives both cuts as byte offsets, so the parts are slices of the
UTF-8 bytes. The parts are put together behind three markers, either prefix first (psm) or
suffix first (spm); some texts stay plain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.boundary_set import character_boundaries
from cinerank.llm.common import table, text_of
from cinerank.llm.hashing import slices

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 from the hash of the seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def rearrange(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Each document's training text: doc_id, n, form, prefix_chars, middle_chars, text.

    `plain` percent of the texts stay as they are, as do empty ones and those that hold a
    marker; of the others, `suffix_first` percent begin with the suffix. n counts the original
    text's characters (code points). prefix_chars and middle_chars are null for plain texts. A
    null text is empty and a null doc_id counts as an empty one. Repeated rows give repeated
    results; extra columns are not read.
    """
    first, second, third, fourth = _draws(seed)
    text = F.col("text")
    stays = (text == "") | (third % 100 >= 100 - plain)
    for marker in markers:
        stays |= text.contains(marker)
    form = F.when(stays, "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text_of(docs).alias("text")).select("doc_id", form.alias("form"), first.alias("first"), second.alias("second"), "text")
    of_prefix, of_suffix, of_middle = (marker.encode() for marker in markers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            found = []
            draws = zip(*(rows.column(name).to_pylist() for name in ("form", "first", "second")))
            for (form, first, second), start, end in zip(draws, offsets.tolist(), offsets[1:].tolist()):
                text = data[start:end]
                boundaries = character_boundaries(text)
                n = len(boundaries) - 1
                if form == "plain":
                    found.append((n, None, None, text.tobytes()))
                    continue
                low, high = sorted((first % (n + 1), second % (n + 1)))
                a, b = boundaries.select(low), boundaries.select(high)
                prefix, middle, suffix = text[:a].tobytes(), text[a:b].tobytes(), text[b:].tobytes()
                head = (of_prefix, prefix, of_suffix, suffix) if form == "psm" else (of_suffix, suffix, of_prefix, prefix)
                found.append((n, low, high - low, b"".join((*head, of_middle, middle))))
            sizes, prefixes, middles, texts = zip(*found)
            yield pa.record_batch(
                {
                    "doc_id": rows.column("doc_id"),
                    "n": pa.array(sizes, pa.int64()),
                    "form": rows.column("form"),
                    "prefix_chars": pa.array(prefixes, pa.int64()),
                    "middle_chars": pa.array(middles, pa.int64()),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def original(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which `rearrange` made `text` in this form."""
    of_prefix, of_suffix, of_middle = markers
    middle = F.substring_index(text, of_middle, -1)

    def parts(lead: str, follow: str) -> tuple[Column, Column]:
        ahead = F.substring_index(F.substring_index(text, follow, 1), lead, -1)
        return ahead, F.substring_index(F.substring_index(text, follow, -1), of_middle, 1)

    prefix, suffix = parts(of_prefix, of_suffix)
    late_suffix, late_prefix = parts(of_suffix, of_prefix)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(text)


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the training texts made of `documents`, and of the texts rebuilt from them."""
    made = rearrange(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(original(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
