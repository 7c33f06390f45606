"""Identify the language of texts by compression.

For each language a zstandard dictionary of raw content is made of sample
texts.  A text is cut into blocks, each block is compressed with every
dictionary, and the language with the smallest sum is that of the text; a
narrow margin over the second rejects the document.  Blocks keep the influence
of the dictionary alike in short and long texts, and a block's lead is bounded,
so that a passage that happens to stand in a dictionary cannot decide alone.

The dictionaries are fitted on a bounded sample: at most ``sample_docs``
labelled documents of each language, chosen by a hash of their id, and
``dictionary_bytes`` of their text.  Prediction reads whole texts.  Null text
and text without letters are ``und`` with score 0 and are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.rows import keep_rows, map_rows

UNDETERMINED = "und"
_LEVEL = 6
_BLOCK = 500


@dataclass(frozen=True)
class LanguageSamples:
    """Raw dictionary content by language."""

    content: dict[str, bytes]


def _plain(text: str) -> bytes:
    """The letters of a text in lower case, other characters as single spaces."""
    return " ".join(re.findall(r"[^\W\d_]+", text.lower())).encode()


def fit_samples(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                sample_docs: int = 400, dictionary_bytes: int = 100_000) -> LanguageSamples:
    """Collect the dictionary of each language from labelled documents.

    Every document gives an equal share of its language's dictionary at most,
    taken from the middle of its text, so that one long text cannot fill it.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    order = Window.partitionBy(lang).orderBy(F.xxhash64(id), id)
    chosen = labelled.select(id, lang).withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= sample_docs)
    share = dictionary_bytes // sample_docs
    middle = F.substring(F.col(text), F.floor(F.length(text) / 2).cast("int") + 1, F.lit(share))
    texts = (labelled.select(id, middle.alias("__text"))
             .join(F.broadcast(chosen), id).select(lang, "__rank", "__text").orderBy(lang, "__rank").collect())
    content: dict[str, bytes] = {}
    for language, _, sample in texts:
        content[language] = (content.get(language, b"") + b" " + _plain(sample))[:dictionary_bytes]
    return LanguageSamples(content)


def predictor(samples: LanguageSamples, min_margin: float = 0.001) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function from a text to its language, a score from 0 to 1 and whether it is rejected.

    The margin is the difference between the two smallest sums as a share of
    the text's size; the score grows with it.  With no language learned, every
    text is ``und``.
    """
    packers = {}
    for language, data in samples.content.items():
        dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=_LEVEL)
        packers[language] = zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False, write_dict_id=False, level=_LEVEL).compress

    def predict(text: str | None) -> tuple[str, float, bool]:
        if not packers or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        plain = _plain(text)
        step = -(-len(plain) // max(1, round(len(plain) / _BLOCK)))
        excess = dict.fromkeys(packers, 0.0)
        for start in range(0, len(plain), step):
            block = plain[start:start + step]
            sizes = {language: len(pack(block)) for language, pack in packers.items()}
            least = min(sizes.values())
            for language, size in sizes.items():
                excess[language] += min(size - least, 0.1 * len(block) + 2)
        (best, language), (second, _) = (sorted((v, k) for k, v in excess.items()) + [(len(plain), "")])[:2]
        margin = (second - best) / len(plain)
        return language, margin / (margin + 10 * min_margin), margin < min_margin
    return predict


def identify(docs: DataFrame, samples: LanguageSamples, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Per row: the id, ``lang_pred``, ``score`` and ``rejected``."""
    def make():
        predict = predictor(samples, **settings)
        return lambda i, t: [(i, *predict(t))]

    return map_rows(docs.select(id, text), make,
                    f"{id} {docs.schema[id].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def drop_undetermined(docs: DataFrame, samples: LanguageSamples, text: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents whose language is rejected."""
    def make():
        predict = predictor(samples, **settings)
        return lambda t: not predict(t)[2]

    return keep_rows(docs, make, text)
