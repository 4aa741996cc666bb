"""Slow, plain versions of the computations, one row at a time, to compare the jobs with."""

import atexit
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import duckdb
import numpy as np

from topicloom.plans import mixtures, reading, text
from topicloom.sources.catalog import SCHEMAS

TRIM_CHARS = "".join(map(chr, range(33)))


def digamma(x: float) -> float:
    steps = max(0, math.ceil(30 - x))
    y = x + steps
    tail = (
        math.log(y)
        - 1 / (2 * y)
        - 1 / (12 * y**2)
        + 1 / (120 * y**4)
        - 1 / (252 * y**6)
    )
    return tail - sum(1 / (x + step) for step in range(steps))


def segment_longest_match(line: str, lexicon: set[str]) -> str:
    words = []
    for han, other in re.findall(
        "([㐀-鿿\U00020000-\U0003ffff]+)|([^ 㐀-鿿\U00020000-\U0003ffff]+)", line
    ):
        words += [other] if other else []
        while han:
            words.append(max([han[0], *filter(han.startswith, lexicon)], key=len))
            han = han[len(words[-1]) :]
    return " ".join(words)


def remove_punctuation(line: str) -> str:
    return "".join(char for char in line if unicodedata.category(char)[0] not in "PS")


def quantize(vector) -> list[int]:
    return [int(x * 100000) for x in vector]


def distance(left, right) -> float:
    return math.dist(quantize(left), quantize(right)) / 100000


def find_nearest_ids(query, points: dict[int, list[float]], k: int = 5) -> list[int]:
    origin = quantize(query)
    squares = [
        sum((a - b) ** 2 for a, b in zip(origin, quantize(point)))
        for point in points.values()
    ]
    return [key for _, key in sorted(zip(squares, points))[:k]]


def em_iterations(
    counts: np.ndarray, start: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Term masses, document masses and log-likelihood after each iteration, with priors 3.5 and 1.1."""

    def joint(by_term, by_document):
        mixtures = (by_document + 2.5) / (by_document + 2.5).sum(axis=1, keepdims=True)
        return (
            mixtures[:, None]
            * (by_term + 0.1)
            / (by_term.sum(axis=0) + 0.1 * len(start))
        )

    masses = start, np.zeros((len(counts), start.shape[1]))
    while True:
        shares = joint(*masses)
        shares *= counts[:, :, None] / shares.sum(axis=2, keepdims=True)
        masses = shares.sum(axis=0), shares.sum(axis=1)
        yield *masses, float((counts * np.log(joint(*masses).sum(axis=2))).sum())


def topic_separation_score(
    documents: list[Counter], topics: list[dict[str, float]]
) -> float:
    """How much better, per token, each document's best topic explains it than no topics do."""
    totals = Counter(term for document in documents for term in document.elements())
    known = {term for topic in topics for term in topic}
    tokens = sum(totals[term] for term in known)

    def gain(document, topic):
        return sum(
            count * math.log(topic.get(term, 0) * tokens / totals[term] / 2 + 0.5)
            for term, count in document.items()
            if term in known
        )

    return (
        sum(max(gain(document, topic) for topic in topics) for document in documents)
        / tokens
    )


class ReferenceTables:
    """The tables of a folder in DuckDB, and what the stored model makes of texts."""

    def __init__(self, folder: str):
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )
        self.stopwords = {word for (word,) in self.rows(reading.STOPWORDS_SQL)}
        self.term_ids = {
            term: term_id for term_id, term in self.rows(reading.STORED_VOCABULARY_SQL)
        }
        self.archive = {key: theta for key, _, theta in self.rows(mixtures.ARCHIVE_SQL)}
        self.history = {
            (name, position): (key, line)
            for name, position, is_valid, key, line in self.rows(
                reading.KEYED_LINES_SQL
            )
            if is_valid
        }
        self.corpus = {
            (name, position): line
            for name, position, line in self.rows("FROM corpus_lines")
        }
        self.article_texts = {
            key: line for key, line, _ in self.rows(text.KEYED_CORPUS_SQL)
        }
        self.request_texts = {
            key: line for key, _, line in self.rows(text.PREPARED_REQUESTS_SQL)
        }
        topics = self.rows("SELECT alpha, weights FROM model_topics ORDER BY topic_id")
        self.alpha, weights = map(np.array, zip(*topics))
        self.set_weights(weights)

    def set_weights(self, weights: np.ndarray) -> None:
        psi = np.vectorize(digamma)
        self.weights, self._affinity = weights, np.exp(
            psi(weights) - psi(weights.sum(axis=1, keepdims=True))
        )

    def rows(self, sql: str) -> list[tuple]:
        return self._database.execute(sql).fetchall()

    def columns(self, sql: str) -> list[str]:
        return self._database.sql(sql).columns

    def terms(self, line: str) -> Counter:
        words = (piece.strip(TRIM_CHARS) for piece in line.split(" "))
        return Counter(
            word for word in words if len(word) > 1 and word not in self.stopwords
        )

    def known(self, line: str) -> dict[int, int]:
        return {
            self.term_ids[term]: n
            for term, n in self.terms(line).items()
            if term in self.term_ids
        }

    def mixture(self, line: str) -> list[float]:
        counts, masses = self.known(line), np.ones(len(self.alpha))
        while counts:
            factors, previous, masses = (
                np.exp([digamma(mass) for mass in masses]),
                masses,
                self.alpha.copy(),
            )
            for term_id, count in counts.items():
                shares = self._affinity[:, term_id] * factors
                masses += count * shares / shares.sum()
            if np.abs(masses - previous).mean() <= 0.001:
                return (masses / masses.sum()).tolist()
        return [0.0] * len(self.alpha)

    def related(self, request_id: int, archive: dict | None = None) -> str | None:
        theta = self.mixture(self.request_texts.get(request_id, ""))
        return (
            ",".join(map(str, find_nearest_ids(theta, archive or self.archive)))
            if any(theta)
            else None
        )

    def response(self, request_id: int, archive: dict | None = None) -> str | None:
        if (related := self.related(request_id, archive)) is None:
            return None
        theta = self.mixture(self.request_texts[request_id])
        leaders = sorted(range(len(theta)), key=lambda topic: -theta[topic])[:2]
        published = sorted(
            {(key, terms) for key, terms in self.rows("FROM topic_keywords") if terms}
        )
        return f"{related}:{','.join(terms for topic in leaders for key, terms in published if key == topic)}"

    def responses_in_turn(
        self, order: list[int] | None = None
    ) -> tuple[list[tuple], dict]:
        """Answer and store requests one by one, by arrival or else in an order of ids. Gives answers and archive."""
        archive, answers = dict(self.archive), []
        arrivals = "SELECT DISTINCT epoch_us(received_at), request_id, articleid, appid FROM article_requests"
        requests = {
            request_id: rest
            for _, request_id, *rest in self.rows(f"{arrivals} ORDER BY ALL")
        }
        for request_id in order or requests:
            articleid, appid = requests[request_id]
            answers.append(
                (
                    request_id,
                    articleid,
                    appid,
                    response := self.response(request_id, archive),
                )
            )
            if response:
                archive[articleid] = self.mixture(self.request_texts[request_id])
        return answers, archive


load_reference_tables = cache(ReferenceTables)
atexit.register(load_reference_tables.cache_clear)
