"""Score texts for toxicity from many weak voters instead of hand-made labels.

Each voter is a small lexicon or a pattern that a text matches or not. Lexicons hold
known insults, and words or word beginnings that labelled toxic texts share, so
that languages without a word list have voters too. How often voters agree over
the whole corpus tells how accurate each one is and which ones say the same thing;
that gives every text a probable label. A linear classifier over words then learns
those labels, and so also weighs words that no voter knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.logistic import Logistic, fit_logistic
from quarry.llm.words import beginnings, letters_only, slices, split_words

#: Known insults, dealt to the lexicons together with the learned terms.
INSULTS = (
    "arrogant bastard bastards bigot bimbo bitch brainless braindead bully clown clowns coward cowards creep creepy "
    "cretin degenerate despicable dimwit dirtbag disgrace disgusting douche dumb dumbass dumbest dunce failure fatso filth filthy "
    "fool foolish freak freaks garbage ghastly halfwit hideous hypocrite idiot idiotic idiots ignorant imbecile "
    "incompetent jackass jerk jerks lame lazy liar liars loser losers lowlife lunatic maggot miserable moron "
    "moronic morons nasty nitwit obnoxious parasite pathetic pig pigs psycho punk rat repulsive retard retarded revolting "
    "rotten scoundrel scum scumbag shameful sickening sicko simpleton slob slut snob spineless stupid stupidity subhuman "
    "swine thug traitor trash twit ugly useless vermin vile weakling weirdo whore wimp worthless wretched"
).split()
#: Patterns; each is one voter.
PATTERNS = (r"(?i)\byou (are|re|stupid|dirty|little)\b", r"(?i)\bshut up\b", r"(?i)\b(kill|hate|hurt) (you|yourself|them|him|her)\b", r"(?i)\bgo (die|away|to hell)\b", r"!{3,}")
#: Largest number of texts whose probable labels the classifier learns from, and of labelled texts for its calibration.
SAMPLE_TEXTS = 20_000
FEATURES = 512
LEXICONS = 16
LEARNED_TERMS = 256
#: Bytes of the word beginnings that count as terms beside whole words.
_BEGINNINGS = range(5, 10)
_WORDS = letters_only()


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all words and word beginnings with the number of their text, and the number of texts."""
    words = split_words(texts, _WORDS)
    text = np.repeat(np.arange(len(texts)), words.counts)
    parts = [(np.arange(len(text)), words.hashes), *beginnings(words, _WORDS, _BEGINNINGS)]
    return np.concatenate([hashes for _, hashes in parts]), np.concatenate([text[chosen] for chosen, _ in parts]), len(texts)


_INSULT_HASHES = split_words(pa.array([" ".join(INSULTS)]), _WORDS).hashes


def _present(terms: tuple[np.ndarray, np.ndarray, int], wanted: np.ndarray) -> np.ndarray:
    """Which of these terms each text has."""
    hashes, text, n = terms
    out = np.zeros((n, len(wanted)), bool)
    if len(wanted) and len(hashes):
        order = np.argsort(wanted)
        place = np.minimum(np.searchsorted(wanted[order], hashes), len(wanted) - 1)
        hits = np.flatnonzero(wanted[order][place] == hashes)
        out[text[hits], order[place[hits]]] = True
    return out


def votes(texts: pa.Array, lexicon: np.ndarray, terms: tuple[np.ndarray, np.ndarray, int] | None = None) -> np.ndarray:
    """One row per text and one column per voter: the lexicons, each with every `LEXICONS`th term, and the patterns."""
    filled = texts.fill_null("")
    found = _present(terms or _terms(texts), lexicon)
    return np.column_stack([*(found[:, k::LEXICONS].any(axis=1) for k in range(LEXICONS)), *(pc.match_substring_regex(filled, p).to_numpy(zero_copy_only=False) for p in PATTERNS)])


class LabelModel:
    """How likely each voter fires on toxic and on other texts, from the voters' joint counts alone.

    If two voters are independent given the label, their covariance is the product of
    their strengths. One strength per voter is fitted to all pairs; pairs that agree
    far more than that are correlated, are left out of the next fit, and share one
    voter's weight.
    """

    def __init__(self, together: np.ndarray, rows: int, share: float):
        rate = np.diag(together) / max(rows, 1)
        joint = together / max(rows, 1) - np.outer(rate, rate)
        fires = np.diag(together) >= 3
        used = np.outer(fires, fires) & ~np.eye(len(rate), dtype=bool)
        strength = np.sqrt(np.maximum(rate, 0)) * fires
        for _ in range(5):
            for _ in range(50):
                weight = used @ strength**2
                strength = np.maximum(0.5 * strength + 0.5 * ((used * joint) @ strength) / np.maximum(weight, 1e-12), 0) * fires
            expected = np.outer(strength, strength)
            correlated = np.outer(fires, fires) & ~np.eye(len(rate), dtype=bool) & (joint > 4 * expected + 5 * np.sqrt(np.outer(rate, rate) / max(rows, 1)))
            used = np.outer(fires, fires) & ~np.eye(len(rate), dtype=bool) & ~correlated
        spread = strength / np.sqrt(share * (1 - share))
        self.toxic = np.clip(rate + (1 - share) * spread, 1e-4, 0.99)
        self.other = np.clip(rate - share * spread, 1e-4, 0.99)
        self.weight = fires / (1 + correlated.sum(axis=1))
        self.prior = np.log(share / (1 - share))

    def __call__(self, cast: np.ndarray) -> np.ndarray:
        yes, no = np.log(self.toxic / self.other), np.log((1 - self.toxic) / (1 - self.other))
        return 1 / (1 + np.exp(-np.clip(self.prior + np.where(cast, yes, no) @ self.weight, -30, 30)))


def _joint_votes(batches: Iterator[pa.RecordBatch], lexicon: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many texts each pair of voters fires on together, with the number of texts at the end; one row per task."""
    n, together = 0, 0
    for batch in batches:
        for part in slices(batch, "text"):
            cast = votes(part.column("text"), lexicon).astype(np.float32)
            n, together = n + len(cast), together + (cast.T @ cast).astype(np.int64)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([[*together.reshape(-1).tolist(), n]])], ["together"])


def _term_labels(batches: Iterator[pa.RecordBatch], lexicon: np.ndarray, model: LabelModel | None) -> Iterator[pa.RecordBatch]:
    """Each term with the labels of the texts that have it, added up per slice; a model's probable labels, or else given ones."""
    for batch in batches:
        for part in slices(batch, "text"):
            terms = hashes, text, n = _terms(part.column("text"))
            label = model(votes(part.column("text"), lexicon, terms)) if model else part.column("label").to_numpy(zero_copy_only=False).astype(float)
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            term, place = np.unique(hashes[new], return_inverse=True)
            arrays = [pa.array(term.view(np.int64)), pa.array(np.bincount(place, label[text[new]], len(term))), pa.array(np.bincount(place, minlength=len(term)).astype(float))]
            yield pa.RecordBatch.from_arrays(arrays, ["term", "toxic", "texts"])


def _examples(batches: Iterator[pa.RecordBatch], lexicon: np.ndarray, model: LabelModel, features: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            terms = _terms(part.column("text"))
            packed = np.packbits(_present(terms, features), axis=1)
            probable = model(votes(part.column("text"), lexicon, terms))
            yield pa.RecordBatch.from_arrays([pa.array(probable), pa.array([x.tobytes() for x in packed], pa.binary()), part.column("label")], ["probable", "present", "label"])


def _scores(batches: Iterator[pa.RecordBatch], features: np.ndarray, classifier: Logistic, calibration: Logistic) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            raw = classifier(_present(_terms(part.column("text")), features))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(calibration(_log_odds(raw)[:, None]))], ["doc_id", "score"])


def _log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-9, 1) / np.clip(1 - p, 1e-9, 1))


def _telling_terms(texts: DataFrame, share: float, most: int, least_surprise: float, lexicon: np.ndarray, model: LabelModel | None) -> np.ndarray:
    """The terms whose texts are toxic more often than the overall share, by standard errors."""
    found = texts.mapInArrow(partial(_term_labels, lexicon=lexicon, model=model), "term long, toxic double, texts double")
    surprise = (F.col("toxic") - share * F.col("texts")) / F.sqrt(F.col("texts") * share * (1 - share) + 1)
    summed = found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).filter((surprise >= least_surprise) & (F.col("toxic") >= 0.5 * F.col("texts")))
    return summed.orderBy(F.desc(surprise), "term").limit(most).toArrow().column("term").to_numpy().view(np.uint64)


def sampled_texts(texts: DataFrame, most: int) -> DataFrame:
    """(text) for at most `most` distinct texts, those with the smallest hashes; nulls are left out."""
    hashed = texts.filter("text is not null").select("text", F.xxhash64("text").alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return hashed.filter(F.col("hash") <= F.lit(last).cast("long")).dropDuplicates(["hash"]).select("text")


def score_toxicity(docs: DataFrame, labels: DataFrame, default_share: float = 0.1) -> DataFrame:
    """(doc_id, score) for every row of `docs` (doc_id, text); score is the odds from 0 to 1 that a text is toxic.

    `labels` has (doc_id, label). Labels of at most `SAMPLE_TEXTS` texts give the share of
    toxic texts, up to `LEARNED_TERMS` terms for the lexicons, and the calibration of
    the finished classifier. Voters are counted over all texts; the classifier learns
    from at most `SAMPLE_TEXTS` distinct ones. Null labels are ignored, and of a repeated id one
    counts. Without labels only known insults vote, `default_share` stands in, and scores
    stay uncalibrated. Null and empty texts all get the same low score. Other columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    labels = labels.filter("label is not null").select("doc_id", F.col("label").cast("int").alias("label")).dropDuplicates(["doc_id"])
    known = labels.agg(F.count("*"), F.sum("label")).first()
    share = min(max((known[1] + 1) / (known[0] + 2), 0.001), 0.999) if known[0] else default_share
    labelled = texts.filter("text is not null").join(F.broadcast(labels.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_TEXTS)), "doc_id")
    labelled = labelled.groupBy("text").agg(F.max("label").alias("label")).orderBy(F.xxhash64("text")).limit(SAMPLE_TEXTS)
    learned = _telling_terms(labelled, share, LEARNED_TERMS, 4.0, _INSULT_HASHES, None)
    lexicon = np.unique(np.concatenate([learned, _INSULT_HASHES]))

    counted = texts.select("text").mapInArrow(partial(_joint_votes, lexicon=lexicon), "together array<long>")
    pairs = counted.select(F.posexplode("together")).groupBy("pos").agg(F.sum("col").alias("n")).toArrow()
    voters = LEXICONS + len(PATTERNS)
    together = np.zeros(voters * voters + 1)
    together[pairs.column("pos").to_numpy()] = pairs.column("n").to_numpy()
    rows = int(together[-1])
    model = LabelModel(together[:-1].reshape(voters, voters), rows, share)

    sample = sampled_texts(texts, SAMPLE_TEXTS).withColumn("label", F.lit(None).cast("int"))
    features = _telling_terms(sample, share, FEATURES, 2.0, lexicon, model)

    def examples(df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = df.mapInArrow(partial(_examples, lexicon=lexicon, model=model, features=features), "probable double, present binary, label int").toArrow()
        packed = np.frombuffer(b"".join(found.column("present").to_pylist()), np.uint8).reshape(found.num_rows, -(-len(features) // 8))
        return found.column("probable").to_numpy(), np.unpackbits(packed, axis=1, count=len(features)).astype(float), found.column("label").to_numpy()

    probable, present, _ = examples(sample)
    classifier = fit_logistic(present, probable, penalty=1.0)
    calibration = Logistic(np.zeros(1), np.ones(1), np.array([1.0, 0.0]))
    if known[0]:
        _, present, label = examples(labelled)
        if len(label):
            calibration = fit_logistic(_log_odds(classifier(present))[:, None], label.astype(float), penalty=0.01)
    return texts.mapInArrow(partial(_scores, features=features, classifier=classifier, calibration=calibration), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
