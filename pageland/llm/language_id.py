"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageland.llm.batches import text_slices

ORDER = 4
TEXTS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
# Of the labelled sample, one text in CALIBRATION sets the rejection limits instead of the counts.
CALIBRATION = 5
MARGIN = 1.5
# Excess that chance explains, in multiples of the median one.
CHANCE = 10
# The share of the calibration texts that may be junk, and the texts that a language's limit needs.
JUNK = 0.01
ENOUGH = 10


def letters_only(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def character_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the n-grams that end at each character of the words, their reach and their word.

    A word begins and ends with a space. 16 bits hold a character, so the code of an n-gram is
    the lowest n times 16 bits, and its context is the code without the last character. reach
    is the longest n for which the n-gram stays inside the word.
    """
    joined = " " + " ".join(words) + " "
    chars = (np.frombuffer(joined.encode("utf-32-le"), dtype="<u4") & 0xFFFF).astype(np.uint64)
    code = np.zeros(len(chars), dtype=np.uint64)
    for back in range(ORDER):
        code[back:] |= chars[: len(chars) - back] << np.uint64(16 * back)
    spaces = np.flatnonzero(chars == 32)
    word = np.repeat(np.arange(len(words)), np.diff(spaces))
    reach = np.minimum(np.arange(1, len(chars)) - spaces[word] + 1, ORDER)
    return code[1:], reach, word


def gram(code: np.ndarray, n: int) -> np.ndarray:
    return code & np.uint64((1 << 16 * n) - 1)


def kneser_ney(words: Counter) -> list[tuple[np.ndarray, ...]]:
    """For each n: sorted n-grams with their discounted shares, sorted contexts with their back-off."""
    code, reach, word = character_grams(list(words))
    times = np.fromiter(words.values(), dtype=np.float64)[word]
    tables = []
    for n in range(1, ORDER + 1):
        inside = reach >= n
        grams, place = np.unique(gram(code[inside], n), return_inverse=True)
        counts = np.bincount(place, weights=times[inside])
        if n < ORDER:
            # A shorter n-gram counts the characters that precede it, unless it begins a word.
            longer = np.unique(gram(code[reach > n], n + 1))
            preceded = np.bincount(np.searchsorted(grams, gram(longer, n)), minlength=len(grams))
            first = grams >> np.uint64(16 * (n - 1)) == 32
            counts = np.where(first & (n > 1), counts, np.maximum(preceded, 1))
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        contexts, of = np.unique(grams >> np.uint64(16), return_inverse=True)
        totals = np.bincount(of, weights=counts)
        tables.append((grams, (counts - discount).clip(0) / totals[of], contexts, discount * np.bincount(of) / totals))
    return tables


def merged(keys: list[np.ndarray], values: list[np.ndarray], default: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted key array for all languages, with a column of values for each."""
    every = np.unique(np.concatenate(keys))
    table = np.full((len(every), len(keys)), default)
    for column, (k, v) in enumerate(zip(keys, values)):
        table[np.searchsorted(every, k), column] = v
    return every, table


class LanguageModels:
    """The models of all languages, and the words that this worker has scored with them."""

    WORDS = 500_000

    def __init__(self, languages: list[str], tables: list[list[tuple[np.ndarray, ...]]]):
        self.languages = languages
        self.orders = []
        for order in zip(*tables):
            grams, shares, contexts, backoffs = zip(*order)
            self.orders.append((merged(grams, shares, 0.0), merged(contexts, backoffs, 1.0)))
        self.alphabet = len(self.orders[0][0][0]) + 1
        # Per language: the usual bits a character, and the excess over them that a text may show.
        # Short texts vary more: chance over the root of a text's length comes on top.
        self.usual = np.zeros(len(languages))
        self.allowed = np.full(len(languages), np.inf)
        self.chance = 0.0
        self.forget()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "bits")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.bits = np.zeros((0, len(self.languages) + 1))

    def word_bits(self, words: list[str]) -> np.ndarray:
        """For each word its bits under every language, and its number of characters."""
        code, reach, word = character_grams(words)
        chance = np.full((len(code), len(self.languages)), 1 / self.alphabet)
        for n, ((grams, shares), (contexts, backoffs)) in enumerate(self.orders, start=1):
            rows = np.flatnonzero(reach >= n)
            wanted = gram(code[rows], n)
            for keys, values, key, apply in (
                (contexts, backoffs, wanted >> np.uint64(16), np.multiply),
                (grams, shares, wanted, np.add),
            ):
                at = np.searchsorted(keys, key).clip(max=len(keys) - 1)
                hit = keys[at] == key
                chance[rows[hit]] = apply(chance[rows[hit]], values[at[hit]])
        starts = np.searchsorted(word, np.arange(len(words)))
        bits = np.add.reduceat(-np.log2(chance), starts)
        return np.column_stack([bits, np.bincount(word, minlength=len(words))])

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """For each text the bits of all its words, and their characters; 0 without letters."""
        if len(self.known) > self.WORDS:
            self.forget()
        split = [text.split() for text in texts]
        fresh = list(set().union(*split).difference(self.known))
        letters = [letters_only(word.decode()) for word in fresh]
        scored = np.zeros((len(fresh), self.bits.shape[1]))
        if any(letters):
            scored[[bool(x) for x in letters]] = self.word_bits([x for x in letters if x])
        self.known.update(zip(fresh, range(len(self.bits), len(self.bits) + len(fresh))))
        self.bits = np.concatenate([self.bits, scored])
        at = [np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words)) for words in split]
        return np.array([self.bits[i].sum(axis=0) for i in at]).reshape(len(texts), -1)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of each text."""
        bits = self.text_bits(texts)
        chars = bits[:, -1]
        entropy = bits[:, :-1] / np.maximum(chars, 1)[:, None]
        best = entropy.argmin(axis=1)
        lead = np.exp2(-(entropy - entropy.min(axis=1, keepdims=True)) * np.maximum(chars, 1)[:, None])
        score = np.where(chars > 0, 1 / lead.sum(axis=1), 0.0)
        excess = entropy[np.arange(len(best)), best] - self.usual[best] - self.chance / np.sqrt(np.maximum(chars, 1))
        names = [self.languages[b] if c else UNDETERMINED for b, c in zip(best, chars)]
        return names, score, (chars == 0) | (excess > self.allowed[best])


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About per_language whole texts of each language, chosen by a hash of doc_id."""
    counts = docs.groupBy("lang").count().collect()
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return docs.filter(draw < share[F.col("lang")])


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Fit one character model per language on about per_language texts of each.

    labelled has doc_id, text and lang; rows with a null in text or lang teach nothing. One task
    reads the sample of a language. A fifth of the sample isn't counted but calibrates the
    rejection: a text is turned down if its cross-entropy exceeds the usual one by more than that
    of nearly all these texts did, with a margin and in view of its length. A language with
    fewer than ENOUGH of these texts goes by the limits of the others.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    if labelled.isEmpty():
        return None
    sample = labelled_sample(labelled, per_language)
    # A hash of its own: callers may have held out texts by another one.
    calibrating = F.pmod(F.xxhash64("doc_id", "text", F.lit("calibration")), F.lit(CALIBRATION)) == 0

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        words = Counter(w for text in rows["text"] for w in map(letters_only, text.split()) if w)
        arrays = [a.astype("<f8" if a.dtype.kind == "f" else "<u8").tobytes() for t in kneser_ney(words) for a in t] if words else []
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "arrays": [arrays]})

    fitted = sample.filter(~calibrating).groupBy("lang").applyInPandas(fit, "lang string, arrays array<binary>")
    rows = sorted((r for r in fitted.collect() if r["arrays"]), key=lambda r: r["lang"])
    if not rows:
        return None
    kinds = ["<u8", "<f8", "<u8", "<f8"]
    tables = [
        [tuple(np.frombuffer(a, dtype=k) for a, k in zip(r["arrays"][i : i + 4], kinds)) for i in range(0, 4 * ORDER, 4)]
        for r in rows
    ]
    models = LanguageModels([r["lang"] for r in rows], tables)
    calibrate(models, sample.filter(calibrating))
    return models


def calibrate(models: LanguageModels, texts: DataFrame) -> None:
    """Set each language's usual cross-entropy and the excess that passes, from texts not trained on."""
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_texts in text_slices(batches):
            bits = shared.value.text_bits(slice_texts)
            entropy = bits[:, :-1] / np.maximum(bits[:, -1:], 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang"), pa.array(bits[:, -1]), pa.array(entropy.tolist(), pa.list_(pa.float64()))],
                names=["lang", "chars", "entropy"],
            )

    measured = texts.select("lang", "text").mapInArrow(entropies, "lang string, chars double, entropy array<double>")
    place = F.create_map(*[F.lit(x) for i, lang in enumerate(models.languages) for x in (lang, i)])
    own = measured.filter(F.col("chars") > 0).select("lang", "chars", F.get("entropy", place[F.col("lang")]).alias("own"))
    rows = own.filter(F.col("lang").isin(models.languages)).toPandas()
    usual = rows.groupby("lang")["own"].median()
    rows = rows[rows.groupby("lang")["own"].transform("size") >= ENOUGH]
    if rows.empty:
        return
    excess, root = rows["own"] - rows["lang"].map(usual), np.sqrt(rows["chars"])
    models.chance = CHANCE * (excess.abs() * root).median()
    # Junk with a label must not set the limit, so the largest values don't count.
    beyond = np.sort(excess - models.chance / root)[: -1 - int(JUNK * len(rows))]
    for at, lang in enumerate(models.languages):
        # A language with few texts is held to the highest of all, with the limit of the others.
        few = lang not in set(rows["lang"])
        models.usual[at] = max(usual.max(), usual.get(lang, 0.0)) if few else usual[lang]
        models.allowed[at] = MARGIN * max(0.0, beyond[-1])


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Add lang_pred, lang_score and lang_rejected, judged by the whole text alone.

    lang_pred is the language whose model needs the fewest bits a character; a text that is
    null or has no letter gets 'und' and score 0. lang_score is that language's share of the
    likelihood. lang_rejected marks 'und' and texts that fit no language. Without models, as
    after training on an empty table, every text is 'und'. docs needs doc_id and text.
    """
    if models is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.lit(True).alias("lang_rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            names, score, rejected = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names), pa.array(score), pa.array(rejected)],
                names=["doc_id", "lang_pred", "lang_score", "lang_rejected"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, lang_score double, lang_rejected boolean"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document: the CRC-32 of its id as text, modulo folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Train on the labelled documents outside fold 0 and predict every document's language."""
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False))
    models = train(docs.filter(~held_out))
    predicted = identify(docs, models)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def drop_unidentified(docs: DataFrame, folds: int = 5) -> DataFrame:
    """The documents that fit a language of the labelled ones, with all their columns.

    Texts without a letter go too. If no document has both a text and a language, there is
    nothing to judge by and all stay.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), folds) == 0, F.lit(False))
    models = train(docs.filter(~held_out))
    if models is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(~shared.value.predict(texts)[2]))

    return docs.mapInArrow(keep, docs.schema)
