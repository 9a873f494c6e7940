"""Language identification by compression.

Each language is a raw-content dictionary of bounded size, cut from a bounded
sample of labelled texts.  A text belongs to the language whose dictionary
compresses it best; how much worse the second best does is the score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LEVEL, _BLOCK = 6, 16_384


def letters(text: str) -> bytes:
    """The words of a text in lower case, without digits and punctuation."""
    return (" " + _NOT_LETTERS.sub(" ", text.lower())).encode("utf-8", "replace")


@dataclass(frozen=True)
class LanguageProfiles:
    """Dictionaries by language, most frequent language first (it wins ties)."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> dict[str, zstd.ZstdCompressor]:
        out = {}
        for lang, content in self.dictionaries.items():
            params = zstd.ZstdCompressionParameters.from_level(
                _LEVEL, source_size=_BLOCK, dict_size=len(content), write_content_size=True,
                write_checksum=False, write_dict_id=False, min_match=3, search_log=3)
            data = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=params)
            out[lang] = zstd.ZstdCompressor(dict_data=data, compression_params=params)
        return out


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 profile_bytes: int = 32_768, sample_texts: int = 200, text_chars: int = 4_000) -> LanguageProfiles:
    """Dictionaries of at most ``profile_bytes`` from about ``sample_texts`` distinct texts a language.

    Rows without text, letters or language teach nothing.  The sample is drawn
    by a hash of the text, so it depends neither on row order nor on ids, and
    each sampled text gives at most ``text_chars`` characters.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles({})
    place = F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * sample_texts / n))])
    sample = (rows.withColumn("place", place).where(F.col("place") <= share[F.col("lang")])
              .select("lang", "place", F.substring("text", 1, text_chars).alias("text"))
              .dropDuplicates(["lang", "place"])
              .groupBy("lang").agg(F.slice(F.array_sort(F.collect_list(F.struct("place", "text"))),
                                           1, sample_texts).alias("texts")))
    content = {r.lang: b"".join(letters(t.text) for t in r.texts)[:profile_bytes] for r in sample.collect()}
    return LanguageProfiles({lang: content[lang] for lang in sorted(content, key=lambda x: (-sizes[x], x))})


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, keep: list[str], text_col: str = "text",
                       min_score: float = 0.01, min_bytes: int = 200) -> DataFrame:
    """``keep`` columns plus ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A null text or one without letters is ``und`` with score 0.  Long texts are
    compressed whole, block by block.  ``accepted`` is false for ``und`` and
    for texts of ``min_bytes`` or more whose score is below ``min_score``:
    they are in none of the languages, or in several.  Shorter texts always
    have narrow margins, so these do not speak against them.  Without any
    profile every text is ``und``.  Repeated rows get equal results.
    """
    schema = T.StructType([docs.schema[c] for c in keep]
                          + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                             T.StructField("accepted", T.BooleanType())])

    def run(batches):
        compressors = profiles.compressors()

        def judge(text):
            if not compressors or not text or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0, False
            data = letters(text)
            blocks = [data[i:i + _BLOCK] for i in range(0, len(data), _BLOCK)]
            sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in compressors.items()}
            best = min(sizes, key=sizes.get)
            others = [n for lang, n in sizes.items() if lang != best]
            score = 1.0 - sizes[best] / min(others) if others else 1.0
            return best, score, score >= min_score or len(data) < min_bytes

        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            results = [pa.array([row[i] for row in found], kind)
                       for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *results], names=schema.names)

    return docs.select(*keep, docs[text_col].alias("__text")).mapInArrow(run, schema)
