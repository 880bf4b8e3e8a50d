"""Language identification with a string kernel.

Two texts are similar in so far as they hold the same character n-grams of one to three letters
(presence, not counts). A bounded set of landmark texts stands for the kernel's feature space
(Nystroem's method); one-versus-rest kernel ridge regression on it gives a value near 1 for a
text's own language and near 0 for the others.

These values only compare the known languages with each other. Whether a text is in any of them is
told by its familiarity: the share of its trigrams that the landmarks of one language hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm.ridge import ridge, summed_products
from podium.llm.tables import pieces, text_bytes

UNDETERMINED = "und"


def _symbols() -> np.ndarray:
    """Six bits for every byte: 0 between words, 1 to 26 for letters, the rest for bytes beyond ASCII."""
    table = np.zeros(256, np.int32)
    table[97:123] = table[65:91] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 37
    return table


_SYMBOLS = _symbols()
#: Trigrams, bigrams and single symbols have codes one after another.
_CODES = (1 << 18) + (1 << 12) + (1 << 6)


def _codes(data: np.ndarray) -> list[np.ndarray]:
    """The codes of the n-gram that starts at each byte, for the three lengths."""
    padded = np.zeros(len(data) + 2, np.int32)
    padded[:-2] = _SYMBOLS[data]
    one, two, three = padded[:-2], padded[1:-1], padded[2:]
    return [one << 12 | two << 6 | three, (one << 6 | two) + (1 << 18), one + (1 << 18) + (1 << 12)]


def _grams(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text that each byte belongs to, and the codes of the n-grams that start there. Two spaces after
    each text keep the next one out of its last n-grams."""
    data, offsets = text_bytes(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    spaced = np.insert(data, np.repeat(offsets[1:], 2), 32)
    return rows, [codes[np.arange(len(data)) + 2 * rows] for codes in _codes(spaced)]


def _landmark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        data, offsets = text_bytes(piece.column(1))
        sets = [np.unique(np.concatenate(_codes(data[low:high]))).tolist() for low, high in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sets, pa.list_(pa.int32()))], ["lang", "codes"])


class Model(NamedTuple):
    """Everything that scores a text; its size is set by the number of landmarks."""

    languages: list[str]
    #: The place of each code among the landmarks' n-grams; the last place is for all others.
    place: np.ndarray
    #: From presence of the landmarks' n-grams to kernel values, and from those to features.
    landmarks: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray
    #: For each language, which of the landmarks' n-grams its own landmarks hold; the last place is for all others.
    held: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        present = np.zeros((len(texts), len(self.landmarks) + 1), np.float32)
        rows, grams = _grams(texts)
        for codes in grams:
            present[rows, self.place[codes]] = 1
        present = present[:, :-1]
        size = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
        kernel = (present @ self.landmarks) / size
        return np.hstack([kernel @ self.whitening, np.ones((len(texts), 1), np.float32)])

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """For each text, the largest share of its trigrams with a letter that one language's landmarks hold."""
        rows, (codes, *_) = _grams(texts)
        rows, places = rows[codes > 0], self.place[codes[codes > 0]]
        most = np.zeros(len(texts))
        for held in self.held:
            most = np.maximum(most, np.bincount(rows[held[places]], minlength=len(texts)))
        return most / np.maximum(np.bincount(rows, minlength=len(texts)), 1)


def _by_language(rows: DataFrame, counts: dict[str, int], wanted: int) -> DataFrame:
    """About ``wanted`` rows of each language, chosen by a hash of their key."""
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(value) for language, count in counts.items() for value in (language, min(1.0, wanted / count))])
    return rows.where(part < shares[F.col("lang")])


def fit_languages(documents: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang", landmarks: int = 32, rows: int = 4000, penalty: float = 1e-4) -> Model:
    """Learns the languages of the rows whose language isn't null. The model is fitted on a sample of
    about ``rows`` rows of each language, of which about ``landmarks`` are landmarks; a rarer
    language gives all its rows. The key only decides which rows are sampled."""
    known = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros(_CODES, np.int32), np.zeros((0, 1), np.float32), np.zeros((1, 1), np.float32), np.zeros((2, 0)), np.zeros((0, 1), bool))
    chosen = _by_language(known, counts, landmarks).select("lang", "text").mapInArrow(_landmark, "lang string, codes array<int>").collect()
    owners = [languages.index(row["lang"]) for row in chosen if row["codes"]]
    chosen = [np.array(row["codes"], np.int32) for row in chosen if row["codes"]]
    grams = np.unique(np.concatenate([np.zeros(1, np.int32), *chosen]))
    place = np.full(_CODES, len(grams), np.int32)
    place[grams] = np.arange(len(grams))
    presence = np.zeros((len(grams), max(len(chosen), 1)), np.float32)
    held = np.zeros((len(languages), len(grams) + 1), bool)
    for column, codes in enumerate(chosen):
        presence[place[codes], column] = 1 / np.sqrt(len(codes))
        held[owners[column], place[codes]] = True
    values, vectors = np.linalg.eigh((presence.T @ presence).astype(np.float64))
    kept = values > 1e-6 * max(values[-1], 1e-6)
    whitening = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    model = Model(languages, place, presence, whitening, np.zeros((0, 0)), held)
    width = whitening.shape[1] + 1

    def products(batch: pa.RecordBatch) -> np.ndarray:
        parts = [np.zeros((0, width + len(languages)))]
        for piece in pieces(iter([batch]), "text"):
            own = np.array(languages) == np.array(piece.column(1).to_pylist())[:, None]
            parts.append(np.hstack([model.features(piece.column(0)), own]))
        return np.concatenate(parts)

    sample = _by_language(known, counts, rows).select("text", "lang")
    return model._replace(weights=ridge(summed_products(sample, products, width + len(languages)), width, penalty))


def identify_languages(documents: DataFrame, model: Model, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Returns ``row`` (a struct of the columns to ``keep``), ``lang_pred``, ``score`` (0 to 1) and
    ``familiarity`` (0 to 1) for every row. The text alone decides. A text that is null or has no
    letter is ``und`` with score and familiarity 0, as is every text if the model knows no language.
    Ties go to the language that sorts first. A text in an unknown language gets the known one that
    is nearest, with a low familiarity."""
    names = np.array(model.languages or [UNDETERMINED])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values = np.zeros((piece.num_rows, 1))
            if model.languages:
                values = model.features(piece.column(1)) @ model.weights
            best = values.argmax(1)
            top = np.clip(values[np.arange(len(best)), best], 0, 1)
            columns = [piece.column(0), piece.column(2), pa.array(names[best].tolist(), pa.string()), pa.array(top.astype(np.float64))]
            columns.append(pa.array(model.familiarity(piece.column(1))))
            yield pa.RecordBatch.from_arrays(columns, ["row", "letters", "lang_pred", "score", "familiarity"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = documents.select(F.struct(*keep).alias("row"), F.col(text).alias("text"), letters)
    schema = StructType([rows.schema["row"], *StructType.fromDDL("letters boolean, lang_pred string, score double, familiarity double")])
    scored = rows.mapInArrow(score, schema)
    return scored.select(
        "row", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        *[F.when(F.col("letters"), F.col(name)).otherwise(0.0).alias(name) for name in ("score", "familiarity")])
