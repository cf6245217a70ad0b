"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is the
product of its letters' vectors, each rotated by its place (binding); a text is
the sum of its runs (bundling), and a language's prototype is the sum of its
training texts.  A text gets the language whose prototype has the largest cosine
with it.  Prototypes are summed inside the tasks, so a task sends one vector per
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.textbytes import lean

DIMENSIONS = 1024
# Letter codes: 0 stands between words, a-z have their own, other letters share the rest.
CODES = 64
RUN_CHARS = 1 << 20
# Texts bundled together, and runs whose vectors exist at one time: they bound a task's memory.
TEXTS_AT_ONCE = 512
RUNS_AT_ONCE = 4096
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """The code of every code point, upper and lower case alike."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(len(codes)):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % 65521 % (CODES - 27)
    return codes


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    signs = np.random.default_rng(7).integers(0, 2, (CODES, DIMENSIONS), np.int8)
    return 2 * signs - 1


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """Bound vectors of letter runs, given as base-64 numbers of three codes."""
    letters = letter_vectors()
    bound = np.roll(letters, 2, 1)[runs >> 12]
    bound *= np.roll(letters, 1, 1)[(runs >> 6) & 63]
    bound *= letters[runs & 63]
    return bound.astype(np.float32)


def bundle(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One bundled vector per text, and whether the text has a letter."""
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    has_letter = np.zeros(len(texts), bool)
    lo = 0
    while lo < len(texts):
        hi, size, part = lo, 0, []
        while hi < min(len(texts), lo + TEXTS_AT_ONCE) and (hi == lo or size + len(texts[hi] or "") < RUN_CHARS):
            part.append(texts[hi] or "")
            size += len(part[-1]) + 2
            hi += 1
        # Every text stands between its own two separators.
        joined = "\n" + "\n\n".join(part) + "\n"
        codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
        owner = np.repeat(np.arange(len(part)), [len(p) + 2 for p in part])
        opens = np.diff(owner, prepend=-1) > 0
        keep = (codes > 0) | (np.roll(codes, 1) > 0) | opens  # one separator between words
        codes, owner = codes[keep].astype(np.int64), owner[keep]
        has_letter[lo:hi] = np.bincount(owner[codes > 0], minlength=len(part)) > 0
        runs = (codes[:-2] << 12) | (codes[1:-1] << 6) | codes[2:] if len(codes) > 2 else codes[:0]
        owner = owner[1:-1][:len(runs)]
        whole = ((runs >> 6) > 0) & ((runs & 4095) > 0)  # two separators in a row stand between texts
        runs, owner = runs[whole], owner[whole]
        counts = np.bincount(runs, minlength=CODES**3)
        used = np.flatnonzero(counts)
        place = np.zeros(CODES**3, np.int64)
        place[used] = np.arange(len(used))
        for at in range(0, len(used), RUNS_AT_ONCE):  # bounds the tables, whatever the script
            own = used[at:at + RUNS_AT_ONCE]
            mine = (place[runs] >= at) & (place[runs] < at + len(own))
            table = np.bincount(owner[mine] * len(own) + place[runs[mine]] - at,
                                minlength=len(part) * len(own)).reshape(len(part), len(own))
            vectors[lo:hi] += table.astype(np.float32) @ run_vectors(own)
        lo = hi
    return vectors, has_letter


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass
class Prototypes:
    """Languages, their unit vectors, and the mean text that is taken off before comparing."""

    languages: list[str]
    vectors: np.ndarray
    mean: np.ndarray

    def compare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language (index), its cosine, and whether there was a letter to judge by."""
        best, cosine = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.float32)
        known = np.zeros(len(texts), bool)
        for lo in range(0, len(texts), TEXTS_AT_ONCE):
            part = slice(lo, lo + TEXTS_AT_ONCE)
            vectors, known[part] = bundle(texts[part].to_pylist())
            cosines = unit(unit(vectors) - self.mean) @ self.vectors.T
            best[part], cosine[part] = cosines.argmax(1), cosines.max(1)
        return best, cosine, known


def learn_prototypes(labelled: DataFrame, text: str, language: str) -> Prototypes:
    """Bundle all labelled texts by language; rows without a language or a letter are left out.

    The number of languages bounds what reaches the driver: tasks send one vector each."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        parts = (batch.slice(lo, TEXTS_AT_ONCE) for batch in batches
                 for lo in range(0, batch.num_rows, TEXTS_AT_ONCE))
        for batch in parts:
            names = np.array(batch.column("language").to_pylist())
            vectors, has_letter = bundle(batch.column("text").to_pylist())
            vectors = np.hstack([unit(vectors), np.ones((len(names), 1), np.float32)])
            for name in np.unique(names[has_letter]):
                total[name] = total.get(name, 0) + vectors[has_letter & (names == name)].sum(0, np.float64)
        if total:
            yield pa.RecordBatch.from_pydict({"language": list(total), "total": [v.tolist() for v in total.values()]})

    source = labelled.where(labelled[language].isNotNull()).select(
        labelled[text].alias("text"), labelled[language].alias("language"))
    parts = source.mapInArrow(lean(sums), "language string, total array<double>")
    summed = (parts.select("language", F.posexplode("total").alias("at", "value"))
              .groupBy("language", "at").agg(F.sum("value").alias("value"))
              .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("total")))
    rows = sorted((r["language"], [x["value"] for x in r["total"]]) for r in summed.collect())
    if not rows:
        return Prototypes([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS))
    means = np.array([v[:-1] for _, v in rows]) / np.array([v[-1:] for _, v in rows])
    mean = means.mean(0)
    return Prototypes([name for name, _ in rows], unit(means - mean).astype(np.float32), mean.astype(np.float32))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter to judge by; null texts have none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(df: DataFrame, text: str, prototypes: Prototypes, language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the predicted language and its score, the cosine cut off at 0 and 1.

    Null texts and texts without a letter are ``und`` with score 0, as is every text when no
    language was learned.  Input columns of the two names are replaced; an empty table stays
    empty.  Equal texts get equal results.
    """
    added = {language, score}
    kept = [c for c in df.columns if c.lower() not in {a.lower() for a in added}]

    @F.arrow_udf("language string, score double")
    @lean
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            if prototypes.languages:
                best, cosine, known = prototypes.compare(column)
                names = np.where(known, np.array(prototypes.languages, object)[best], UNDETERMINED)
                scores = np.where(known, np.clip(cosine, 0, 1), 0.0)
            else:
                names, scores = [UNDETERMINED] * len(column), np.zeros(len(column))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["language", "score"])

    rows = df.select(F.struct(*[df[f"`{c}`"] for c in kept]).alias("row"), judge(df[text]).alias("found"))
    return rows.select(*[F.col(f"row.`{c}`") for c in kept], F.col("found.language").alias(language),
                       F.col("found.score").alias(score))

