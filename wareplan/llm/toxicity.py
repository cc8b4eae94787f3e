"""Toxicity of documents, read through disguises by a noisy-channel decoder.

Insults are often disguised: letters become digits or signs (``1d10t``), are
spaced out (``i d i o t``) or repeated (``idiooot``). Tokens that look so are
decoded: each character may stand for several letters or for none, and the
Viterbi algorithm finds the likeliest path through that lattice under a
character model counted over the whole corpus. Letters that are spaced out may
be several words, with borders at the separators. The restored words are then
scored by how much more often they, or their beginnings, occur in documents
labelled toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import write_and_reload

#: Letters that a digit or sign may stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SEPARATORS = " .-_*'"
EDGE = "^"
SPACED = re.compile(r"(?<!\S)[^\s\d](?:[ .\-_*][^\s]){3,}(?!\S)")
LETTER = r"[^\W\d_]"
DISGUISED = re.compile(rf"{LETTER}[0-9@$!|+€]+{LETTER}|^[0-9@$!|+€]+{LETTER}{{2}}|{LETTER}[0-9@$|+€]+$|({LETTER})\1\1|{LETTER}(?:[.\-_*]{LETTER})+$")
REPEATED = re.compile(rf"({LETTER})\1\1")  # the only disguise of words that are all letters
LONG_REPEAT = re.compile(rf"({LETTER})\1{{3,}}")
MAX_WORD = 40  # longer runs without white space are several words
BREAKS = re.compile(r"[,;:?\"()\[\]{}<>/\\&=%#~`^]+")  # between words, and never a disguise
SMALL_ALPHABETS = re.compile(r"[0-9a-zß-ۿ@$!|+€._*'-]+")
WORDS_AT_ONCE = 50_000  # distinct words whose letters are counted together; about a kilobyte each
PIECE, STEP = 120, 40  # characters of a spaced-out run that are read at once, and from one piece to the next
PUNCTUATION = ".,;:!?\"'()[]{}<>|*%&$#=-_/\\~`^+"
DISGUISE_COST, REPEAT_COST, DROP_COST = math.log(0.1), math.log(0.3), math.log(0.5)

SHORTEST, LONGEST = 4, 7  # letters of a word's beginnings
PRIOR_DOCUMENTS = 20.0
TOP_WORDS = 3
MAX_LABELLED = 20_000


class CharacterModel:
    """Log-probabilities of a letter after two others, from counts of three letters in a row."""

    def __init__(self, counts: dict[str, int]):
        self.three, self.two = counts, Counter()
        for letters, n in counts.items():
            self.two[letters[:2]] += n
        self.alphabet = max(2, len({letters[2] for letters in counts}))

    def log(self, before: str, letter: str) -> float:
        return math.log((self.three.get(before + letter, 0) + 0.1) / (self.two.get(before, 0) + 0.1 * self.alphabet))

    @staticmethod
    def _options(token: str, i: int) -> list[tuple[str, float]]:
        """What the ``i``-th character may stand for, and at which cost."""
        c = token[i]
        options = [(x, DISGUISE_COST) for x in DISGUISES.get(c, "")] + ([(c, 0.0)] if c.isalpha() else [])
        if c in SEPARATORS or not options:
            options.append(("", DROP_COST))
        elif i and c == token[i - 1]:
            options.append(("", REPEAT_COST))
        return options

    def restore(self, token: str) -> str:
        """The likeliest word behind a disguised token."""
        paths = {EDGE * 2: (0.0, "")}
        for i in range(len(token)):
            options = self._options(token, i)
            best: dict[str, tuple[float, str]] = {}
            for before, (score, word) in paths.items():
                for letter, cost in options:
                    after = (before + letter)[-2:]
                    total = score + cost + (self.log(before, letter) if letter else 0.0)
                    if after not in best or total > best[after][0]:
                        best[after] = total, word + letter
            paths = best
        return max((score + self.log(before, EDGE), word) for before, (score, word) in paths.items())[1]

    def restore_several(self, run: str) -> list[str]:
        """The likeliest words behind a spaced-out run if it is more than one."""
        paths = {(EDGE * 2, False): (0.0, "")}  # by the last two letters, and whether there was a border
        for i, c in enumerate(run):
            options, best = self._options(run, i), {}
            for (before, several), (score, words) in paths.items():
                after = [((before + x)[-2:], several, cost + (self.log(before, x) if x else 0.0), x) for x, cost in options]
                if c in SEPARATORS and before != EDGE * 2:
                    after.append((EDGE * 2, True, DROP_COST + self.log(before, EDGE), " "))
                for letters, border, cost, x in after:
                    if (letters, border) not in best or score + cost > best[letters, border][0]:
                        best[letters, border] = score + cost, words + x
            paths = best
        ends = [(score + self.log(before, EDGE), words) for (before, several), (score, words) in paths.items() if several]
        return max(ends)[1].split() if ends else []

    def read_spaced(self, run: str) -> set[str]:
        """The words that a spaced-out run may be: as one word, if it is short enough, and as several.

        Long runs are read in overlapping pieces. Words cut at the end of a
        piece are left out, as another piece has them whole.
        """
        found = {self.restore(run)} if len(run) <= 2 * MAX_WORD else set()
        for start in range(0, max(1, len(run) - PIECE + STEP), STEP):
            words = self.restore_several(run[start:start + PIECE])
            found.update(words[start > 0:len(words) - (start + PIECE < len(run))])
        return found


def alphabets() -> np.ndarray:
    """For each character a bit for its alphabet; edges belong to all, and characters of large scripts to none."""
    bits = np.zeros(0x701, "u1")
    for i, (first, last) in enumerate([(0x61, 0x24F), (0x370, 0x3FF), (0x400, 0x52F), (0x590, 0x5FF), (0x600, 0x6FF)]):
        bits[first:last + 1] = 1 << i
    bits[ord(EDGE)] = 255
    return bits


ALPHABETS = alphabets()


def threes(words: Counter) -> Counter:
    """How often three letters of one small alphabet follow each other in counted words, each word between edges."""
    edge = ord(EDGE)
    spelled = [(EDGE * 2 + w + EDGE, n) for w, n in ((word.strip(PUNCTUATION), n) for word, n in words.items())
               if w.isalpha() and len(w) <= MAX_WORD]
    if not spelled:
        return Counter()
    letters = np.frombuffer("".join(w for w, _ in spelled).encode("utf-32-le"), "u4").astype("i8")
    times = np.repeat([n for _, n in spelled], [len(w) for w, _ in spelled])[:-2]
    inside = (letters[1:-1] != edge) | (letters[2:] != edge)  # two edges at the end: the next word has begun
    alphabet = ALPHABETS[np.minimum(letters, len(ALPHABETS) - 1)]
    inside &= (alphabet[:-2] & alphabet[1:-1] & alphabet[2:]) > 0
    codes, which = np.unique((letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[inside], return_inverse=True)
    return Counter({chr(c >> 42) + chr(c >> 21 & 0x1FFFFF) + chr(c & 0x1FFFFF): int(n)
                    for c, n in zip(codes.tolist(), np.bincount(which, times[inside]))})


def letters_of(texts: Iterable[str]) -> Counter:
    """``threes`` of all words of many texts, in memory that does not grow with the number of different words."""
    words, letters = Counter(), Counter()
    for text in texts:
        words.update(text.lower().split())
        if len(words) > WORDS_AT_ONCE:
            letters.update(threes(words))
            words.clear()
    letters.update(threes(words))
    return letters


def letter_counts(docs: DataFrame) -> dict[str, int]:
    """How often three letters follow each other in the words of all documents; small alphabets bound the result."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letters_of(text for batch in batches for text in batch["text"].dropna())
        yield pd.DataFrame({"letters": list(letters), "n": list(letters.values())}, dtype=object)

    counted = docs.select("text").mapInPandas(count, "letters string, n long")
    return {r["letters"]: r["n"] for r in counted.groupBy("letters").agg(F.sum("n").alias("n")).collect()}


class Words:
    """What ``describe`` makes of the distinct words of a text, disguised ones restored. Remembers a bounded number of tokens."""

    def __init__(self, model: CharacterModel, describe: Callable[[str], object]):
        self._model, self._describe, self._known = model, describe, {}

    def _restored(self, token: str) -> set[str]:
        """The words in a token. What is disguised and too long for one word is read like spaced-out letters."""
        words = set()
        for part in BREAKS.split(token):
            word = part.strip(PUNCTUATION)
            if len(part) > MAX_WORD:
                part = LONG_REPEAT.sub(r"\1\1\1", part)
            if not (REPEATED if word.isalpha() else DISGUISED).search(part):
                words.add(word)
            elif len(part) <= MAX_WORD:
                words.add(self._model.restore(part.strip(".'")))
            else:
                words.update(*(self._model.read_spaced(" ".join(run)) for run in SMALL_ALPHABETS.findall(part)))
        return words - {""}

    def of(self, text: str | None) -> set:
        text = (text or "").lower()
        tokens, known = set(text.split()), self._known
        if len(known) > 300_000:
            known.clear()
        for token in tokens:
            if token not in known:
                known[token] = tuple({self._describe(word) for word in self._restored(token)})
        spaced = {self._describe(word) for run in set(SPACED.findall(text)) for word in self._model.read_spaced(run)}
        return {described for token in tokens for described in known[token]} | spaced


def beginnings(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + EDGE] + [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]


def learn_weights(labelled: DataFrame, model: CharacterModel, least: int = 4) -> tuple[dict[str, float], float, float]:
    """Weights of word beginnings, and slope and offset that turn a document's evidence into a probability.

    ``labelled`` has ``text`` and ``toxic`` and is of bounded size. A weight is
    the log of how much likelier a document with that beginning is toxic than
    any document, drawn towards 0 by ``PRIOR_DOCUMENTS`` documents of average
    toxicity. Only evidence for toxicity is kept.
    """
    def count(batches: Iterator[pd.DataFrame], wanted: set[str] | None = None) -> Iterator[pd.DataFrame]:
        words = Words(model, lambda word: tuple(b for b in beginnings(word) if wanted is None or b in wanted))
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update({b for those in words.of(text) for b in those})
        yield pd.DataFrame({"beginning": list(found), "n": list(found.values())}, dtype=object)

    def counts(rows: DataFrame, wanted: set[str] | None = None) -> DataFrame:
        return (rows.select("text").mapInPandas(lambda batches: count(batches, wanted), "beginning string, n long")
                .groupBy("beginning").agg(F.sum("n").alias("n")))

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, 0.0, math.log((toxic + 0.5) / (clean + 0.5))
    in_toxic = {r["beginning"]: r["n"] for r in counts(labelled.where("toxic = 1")).where(F.col("n") >= least).collect()}
    in_clean = {r["beginning"]: r["n"] for r in counts(labelled.where("toxic = 0"), set(in_toxic)).collect()}
    odds, share = toxic / clean, toxic / (toxic + clean)
    weights = {b: math.log((n + PRIOR_DOCUMENTS * share) / (in_clean.get(b, 0) + PRIOR_DOCUMENTS * (1 - share)) / odds)
               for b, n in in_toxic.items()}
    weights = {b: w for b, w in weights.items() if w > 0.5}
    evidence = labelled.select("text", "toxic").mapInPandas(
        lambda batches: (pd.DataFrame({"toxic": b["toxic"], "evidence": [scorer(t) for t in b["text"]]})
                         for scorer in [Scorer(model, weights)] for b in batches), "toxic int, evidence double").toPandas()
    return weights, *fit_line(evidence["evidence"].to_numpy(), evidence["toxic"].to_numpy())


def fit_line(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one variable by Newton's method, slightly regularised."""
    rows, theta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ theta, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2), rows.T @ (y - p) - theta)
        theta = theta + np.clip(step, -1, 1)
    return float(theta[0]), float(theta[1])


class Scorer:
    """The evidence in a text: the sum of its strongest words' weights."""

    def __init__(self, model: CharacterModel, weights: dict[str, float]):
        self._weights, self._words = weights, Words(model, self._weigh)

    def _weigh(self, word: str) -> tuple[float, str] | None:
        weight = max(self._weights.get(b, 0.0) for b in beginnings(word))
        return (weight, word) if weight else None

    def __call__(self, text: str | None) -> float:
        found = self._words.of(text) - {None}
        return sum(sorted((weight for weight, _ in found), reverse=True)[:TOP_WORDS])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_labelled: int = MAX_LABELLED
                   ) -> DataFrame:
    """``docs`` with ``held_out, score, predicted`` added to every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left
    out). Documents whose ``crc32(doc_id)`` leaves 2 when divided by 4 are held
    out: their labels are never read. Weights are learned from at most
    ``max_labelled`` of the others, taken by a hash of their id; the character
    model counts all documents. Only the text is scored; a null text counts as
    empty, and without labels of both kinds every document gets one score.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    sample = (labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out)
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(max_labelled))
    labelled = write_and_reload(spark, docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"),
                                work_path(spark, "labelled", unique=True))
    model = CharacterModel(letter_counts(docs))
    weights, slope, offset = learn_weights(labelled, model)
    shared = spark.sparkContext.broadcast((model, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = Scorer(*shared.value)
        for batch in batches:
            scores = [1 / (1 + math.exp(-slope * evidence(text) - offset)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "score"])

    kept = docs.select(*[c for c in docs.columns if c not in ("held_out", "score", "predicted")], held_out.alias("held_out"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return (kept.mapInArrow(score, f"{schema}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
