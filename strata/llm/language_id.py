"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
has a raw-content dictionary of sample text; a document's blocks are
compressed with every one of them, and the smallest total names the language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import bound_batches

#: The classifier learns from a bounded sample: an excerpt of so many characters from so many documents of each language.
SAMPLE_DOCUMENTS = 160
EXCERPT_CHARS = 1024
_SAMPLE_PARTS = 64
#: Texts are compressed in blocks of this size, so that long ones don't come to serve as their own dictionary.
BLOCK_BYTES = 2048
LEVEL = 3
#: A prediction is rejected if the next language needs less than this share more than the best.
MIN_MARGIN = 0.005

UNDETERMINED = "und"
#: Bytes of a compressed block that are the same for every dictionary.
_FRAME_BYTES = 8
#: How steeply the score falls as the languages' sizes draw together.
SHARPNESS = 40
PREDICTION = "lang_pred string, score double, accepted boolean"

_BETWEEN_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> bytes:
    """The runs of letters in lower case, joined by single spaces: spelling alone tells languages apart."""
    return _BETWEEN_LETTERS.sub(" ", text.lower()).strip().encode()


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary of sample text for each language in ``docs``.

    The sample is an excerpt from ``SAMPLE_DOCUMENTS`` documents for each language.  A hash of the text spreads both the
    documents and the places of the excerpts.  Rows without text or language are not used, and equal texts count once.
    """
    texts = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    texts = texts.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("spread"))
    start = F.pmod("spread", F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))).cast("int") + 1
    sample = texts.select("lang", "spread", F.col("text").substr(start, F.lit(EXCERPT_CHARS)).alias("excerpt"))
    # First within parts of a language, then among their winners, so that no task meets all of a frequent language.
    part = F.pmod(F.xxhash64("spread"), F.lit(_SAMPLE_PARTS))
    for keys in (["lang", part], ["lang"]):
        sample = sample.withColumn("turn", F.dense_rank().over(Window.partitionBy(*keys).orderBy("spread"))).where(F.col("turn") <= SAMPLE_DOCUMENTS)
        sample = sample.drop("turn").dropDuplicates(["lang", "spread"])
    excerpts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "spread").collect():
        excerpts.setdefault(row["lang"], []).append(row["excerpt"])
    return {lang: b" ".join(map(letters, texts)) for lang, texts in excerpts.items()}


class Classifier:
    """Compressors with the dictionaries of the languages, smallest name first."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> None:
        self.min_margin = min_margin
        self.compressors = []
        for lang, sample in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            self.compressors.append((lang, zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the prediction is accepted."""
        data = letters(text or "")
        if not self.compressors or not data:
            return UNDETERMINED, 0.0, False
        blocks = [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks) - _FRAME_BYTES * len(blocks), lang) for lang, c in self.compressors)
        best = max(1, sizes[0][0])
        score = 1 / sum(math.exp((best - max(1, size)) / best * SHARPNESS) for size, _ in sizes)
        return sizes[0][1], score, len(sizes) == 1 or sizes[1][0] - best >= self.min_margin * best


def predict_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for a text column.

    All of each text is read.  The language is always a learned one, but
    ``und`` with score 0 for null texts and those without a letter; these are
    never accepted.  Ties go to the smaller name.
    """

    bound_batches()

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(dictionaries, min_margin)
        for texts in batches:
            yield pd.DataFrame([classifier.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(text)
