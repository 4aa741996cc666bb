"""Small sample versions of all input tables. All words, articles and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUM_TOPICS = 20
TOPIC_WORDS = [
    [
        chr(0x4E00 + 16 * topic + word) + chr(0x6000 + 16 * topic + word)
        for word in range(12)
    ]
    for topic in range(NUM_TOPICS)
]
STOPWORDS = ["我们", "的"]
TERMS = [word for topic_words in TOPIC_WORDS for word in topic_words] + [
    "我们",
    "茶",
    "a,b",
    "it's",
]
LEXICON = [*TERMS, TOPIC_WORDS[0][0] + TOPIC_WORDS[0][1], "𠀀𠀁", " 我们", "", None]
BIG_ID = 5_000_000_007
START = datetime(2026, 3, 1, 22, tzinfo=UTC)

EDGE_CASE_CONTENTS = [
    None,
    "",
    "   ",
    "<img src='x.png'>",
    "only Latin words",
    f"{TOPIC_WORDS[1][0]} < 3 &amp;lt; {TOPIC_WORDS[1][1]}<script>var tag = '</p>';",
    f"<P\nclass=x>𠀀𠀁{TOPIC_WORDS[2][0]}\\r\\n<!-- <p>{TOPIC_WORDS[3][0]} -->&#x4E20;&#24608;　１２😀",
    "".join(TOPIC_WORDS[4]) * 400,
]


class SampleDataset:
    """Writes the sample tables to ``folder`` as Parquet and exposes their rows as dicts in ``tables``."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._random = random.Random(7)
        self.tables = {
            "articles": self._articles(),
            "train_data": [
                {"content": content}
                for content in self._contents(200) + EDGE_CASE_CONTENTS * 2
            ],
            "article_requests": self._requests(),
            "corpus_lines": self._corpus_lines(),
            "history_lines": self._history_lines(),
            "mixture_lines": self._mixture_lines(),
            "query_points": self._query_points(),
            "model_topics": self._model_topics(),
            "vocab_lines": self._vocab_lines(),
            "topic_keywords": self._topic_keywords(),
            "lexicon": [{"word": word} for word in LEXICON * 2],
            "segmenter_words": [
                {"word": word, "cost": cost} for word in LEXICON for cost in (900, None)
            ],
            "stopword_lines": [
                {"line": line} for line in [" 我们\t", "", "的", "的", "　茶"]
            ],
            "documents": self._documents(),
            "pages": self._pages(),
            "embeddings": self._embeddings(),
        }
        for name, rows in self.tables.items():
            pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")

    def _words(self, doc_index: int) -> list[str]:
        pool = (
            TOPIC_WORDS[doc_index % NUM_TOPICS] * 5
            + self._random.choice(TOPIC_WORDS)
            + STOPWORDS * 3
        )
        return self._random.choices(pool, k=self._random.randint(80, 160))

    def _contents(self, count: int) -> list[str]:
        separators = ["", "", "", "", "，", "。<p>", "<b></b>", " &amp; "]
        return [
            "".join(w + self._random.choice(separators) for w in self._words(i))
            for i in range(count)
        ]

    def _mixture(self) -> list[float]:
        weights = [0.001] * NUM_TOPICS
        for topic in self._random.sample(range(NUM_TOPICS), self._random.randint(1, 3)):
            weights[topic] += self._random.random()
        return [weight / sum(weights) for weight in weights]

    def _in_files(self, lines: list[str]) -> list[dict]:
        file_names = ["b/10.txt", "b/9.txt", "B/é.txt", "b/10.txt"]
        rows = [
            {"file_name": file_names[i % 4], "line_pos": 7 * i, "line": line}
            for i, line in enumerate(lines)
        ]
        return self._random.sample(rows, len(rows))

    def _articles(self) -> list[dict]:
        rows = [
            {"articleid": 280 + i, "appid": [1, 1, 2, None][i % 4], "content": content}
            for i, content in enumerate(
                EDGE_CASE_CONTENTS + self._contents(120) + EDGE_CASE_CONTENTS
            )
        ]
        return [
            *rows,
            rows[1],
            rows[9],
            rows[9],
            rows[30],
            {**rows[9], "articleid": BIG_ID + 1},
        ]

    def _requests(self) -> list[dict]:
        rows = [
            {
                "request_id": i,
                "articleid": i % 9,
                "appid": None if i % 5 == 0 else 1,
                "content": content,
                "sent_at": (
                    None
                    if i % 7 == 3
                    else START + timedelta(hours=5 * self._random.randrange(8))
                ),
                "received_at": START + timedelta(days=2, minutes=i),
            }
            for i, content in enumerate(self._contents(24) + EDGE_CASE_CONTENTS)
        ]
        return [*rows, rows[0], rows[5], rows[24], {**rows[1], "request_id": BIG_ID}]

    def _corpus_lines(self) -> list[dict]:
        edge_cases = [
            "",
            " ",
            "我们 的 蒸菜",
            "\tab\t  Ab a\tb\x01 ab  𠀀 𠀀𠀁 1234 12345 a,b it's",
            "9" * 300,
        ]
        return self._in_files(
            [" ".join(self._words(i)) for i in range(240)] + edge_cases * 2
        )

    def _history_lines(self) -> list[dict]:
        valid = [f"{i},{' '.join(self._words(i))}" for i in range(40)]
        word = TOPIC_WORDS[5][0]
        edge_cases = [
            valid[0],
            f"007,{word},,",
            f"-{BIG_ID},\t{word}  茶",
            "7, ",
            "8,我们 的",
        ]
        out_of_vocab = [f"9,{word} 咖啡 {word} 巧克力 {word}"]
        malformed = [
            "",
            "7,",
            f"7,,{word}",
            "7,aa,bb",
            " 7,aa",
            "7.0,aa",
            "null,aa",
            f"{2**63},aa",
            "aa",
        ]
        return self._in_files(valid + edge_cases + out_of_vocab + malformed)

    def _mixture_lines(self) -> list[dict]:
        def format_line(key, weights):
            return f"({key},[{','.join(map(str, weights))}])"

        shared_mixture = self._mixture()
        zeros = [0.0] * NUM_TOPICS
        lines = [
            format_line(i % 300, shared_mixture if i % 3 == 0 else self._mixture())
            for i in range(330)
        ]
        lines += [
            format_line(BIG_ID, ["1.7E-4", 0.29, 0.29, *zeros[3:]]),
            format_line("+0301", [1, *zeros[1:]]),
        ]
        lines += [format_line(key, zeros) for key in (1, 2, 3, 4, 302)]
        lines += [
            format_line(5, [invalid, *shared_mixture[1:]])
            for invalid in ("NaN", "Infinity", -0.1, 1.1, "1E", " 0.5", "")
        ]
        lines += [
            "",
            format_line("null", shared_mixture),
            format_line(303, shared_mixture[1:]),
            format_line(304, shared_mixture)[:-1],
            format_line(2**63, shared_mixture),
        ]
        return [
            {**row, "appid": [1, 1, 2, None, 3][row["line_pos"] % 5]}
            for row in self._in_files(lines)
        ]

    def _query_points(self) -> list[dict]:
        padding = [0.0] * (NUM_TOPICS - 1)
        invalid = [
            None,
            [],
            padding,
            [0.0, *padding],
            *([value, *padding] for value in (None, float("nan"), -0.1, 1.1)),
        ]
        edge_cases = [
            [1.0, *padding],
            [*padding, 1e-9],
            [1.0] * NUM_TOPICS,
            [1 / NUM_TOPICS] * NUM_TOPICS,
        ]
        return [
            {
                "query_id": i,
                "articleid": 285 + i % 30,
                "appid": [1, 2, None, 9][i % 4],
                "theta": theta,
            }
            for i, theta in enumerate(
                [self._mixture() for _ in range(40)] + edge_cases * 2 + invalid
            )
        ]

    def _model_topics(self) -> list[dict]:
        return [
            {
                "topic_id": topic,
                "alpha": 0.05 + topic / 200,
                "weights": [
                    self._random.randint(5, 9) * 10.0 if term in words else 0.25
                    for term in TERMS
                ],
            }
            for topic, words in reversed(
                list(enumerate([[*TOPIC_WORDS[0], "a,b", "it's"], *TOPIC_WORDS[1:]]))
            )
        ]

    def _vocab_lines(self) -> list[dict]:
        lines = [f"({term},{term_id})" for term_id, term in enumerate(TERMS)]
        return [
            {"line": line} for line in [*lines, lines[0], "", "(,3)", "(aa,x)", "aa,7"]
        ]

    def _topic_keywords(self) -> list[dict]:
        rows = [
            (topic, ",".join(TOPIC_WORDS[topic][:5])) for topic in range(4, NUM_TOPICS)
        ]
        rows += [rows[0], (5, "zz,aa"), (1, None), (2, ""), (6, None), (99, "unknown")]
        return [{"id": topic, "terms": terms} for topic, terms in rows]

    def _documents(self) -> list[dict]:
        def generate_text(topic):
            words = (f"Wört{topic}x{self._random.randrange(12)}" for _ in range(120))
            return "".join(
                word + self._random.choice([" ", ", ", ".\r\n", "\tof "])
                for word in words
            )

        texts = [generate_text(i % NUM_TOPICS) for i in range(100)] + [
            None,
            "",
            "a\r\r\n\nb  +  café\n10%-12% ",
        ]
        return [{"doc_id": i, "text": text} for i, text in enumerate(texts)]

    def _pages(self) -> list[dict]:
        return [
            {"page_id": i, "html": html}
            for i, html in enumerate(["<h1>A, b</h1>c", *EDGE_CASE_CONTENTS])
        ]

    def _embeddings(self) -> list[dict]:
        vectors = [
            [self._random.uniform(-1, 1) for _ in range(3 + i % 2)] for i in range(120)
        ]
        edge_cases = [
            None,
            [],
            [None, 1.0],
            [float("nan"), 1.0],
            [1000.5, 0.0],
            [-1000.0, 0.0],
            [0.0, 0.0],
            [1.0],
        ]
        duplicates = vectors[:1] * 9
        return [
            {"vec_id": i, "embedding": vector}
            for i, vector in enumerate(vectors + duplicates + edge_cases)
        ]
