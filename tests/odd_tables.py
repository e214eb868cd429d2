"""Generate a small synthetic dataset with many ties, duplicates, boundary timestamps and invalid values."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

from tests import payloads
from tests.support import at, append_parquet_file
from tickloom.operators.metrics import GAUGES
from tickloom.sources.tables import table_path

ASSETS = ["bitcoin", "bitcoin", "ethereum", "Bitcoin", "mü nze.$"]
CURRENCIES = ["usd", "usd", "usd", "eur", "USD"]
VALUES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.0,
    1.0,
    1.0,
    2.0,
    2.0,
    3.0,
    4.0,
    4.5,
    50.0,
]
JSON_PRICES = [
    None,
    "5",
    "NaN",
    True,
    [1],
    {},
    0,
    -2,
    *[100, 100.5, 101, 102, 103.25, 97, 16_777_217] * 3,
]
ADDRESSES = [
    None,
    "a",
    "A",
    "b",
    "c",
    "d",
    "é",
    "\uffff",
    "\U0001f600",
    *(f"w{i}" for i in range(40)),
]
ACCOUNTS = [
    "0xaa",
    "0xAA",
    "0xbb",
    "0xÉ",
    "0xé",
    "vault",
    *(f"0x{i}" for i in range(9)),
]
LABELS = ["Shop", "shop", " Shop\xa0", "Büro &amp; Co", "", "0x12...34", "vault"]
METRICS = [
    "up",
    "sent_total",
    "messages_sent_total",
    "t_count",
    "t_sum",
    "total_usd",
    "btc_diff",
]

_SECONDS = [
    -1e-6,
    0,
    0,
    1e-6,
    0.7,
    1,
    59.999999,
    60,
    120,
    120.000001,
    150,
    300,
    600,
    1_800,
    3_599,
    3_599.5,
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables to ``data_dir``. The rows are deterministic for a given seed."""
    generator = _RandomRowGenerator(seed)
    tables = {
        "price_quotes": generator.with_copies(generator.quotes()),
        "watchlist": [("bitcoin", "usd")] * 2
        + [("ethereum", "usd"), ("ethereum", "eur"), ("flat", "usd"), ("x", "y")],
        "spot_responses": [
            (i, generator.time(), *generator.response(generator.spot()))
            for i in range(120)
        ],
        "history_responses": generator.history_responses(),
        "tick_messages": generator.messages([generator.tick() for _ in range(120)]),
        "metric_messages": generator.messages([generator.gauges() for _ in range(60)]),
        "btc_list_responses": [
            (i, generator.time(), *generator.response(generator.summaries()))
            for i in range(80)
        ],
        "btc_tx_responses": generator.detail_responses(),
        "eth_pages": [
            (
                i,
                "url",
                generator.time(),
                generator.choice([200, 403, None]),
                generator.page(),
            )
            for i in range(40)
        ],
        "feed_frames": generator.with_copies(
            (i, i % 2, generator.time(), generator.text(generator.frame()))
            for i in range(200)
        ),
        "producer_log": generator.with_copies(generator.log_entries()),
        "metric_samples": generator.samples(),
    }
    for name, rows in tables.items():
        rows = list(rows)
        generator.shuffle(rows)
        append_parquet_file(table_path(str(data_dir), name), name, rows)
    return str(data_dir)


class _RandomRowGenerator(random.Random):
    def time(self, hours: tuple[int, ...] = (0, 1, 23, 24, 25, 47, 48, 72)) -> datetime:
        return at(self.choice(_SECONDS), hours=self.choice(hours))

    def some(self, items: list, fraction: float) -> list:
        return [item for item in items if self.random() < fraction]

    def with_copies(self, rows: Iterator[tuple]) -> list[tuple]:
        return [row for row in rows for _ in range(self.choice([1, 1, 1, 3]))]

    def text(self, document: object) -> str | None:
        if self.random() < 0.1:
            return self.choice([*payloads.MALFORMED_JSON, "{}", "[]"])
        return json.dumps(
            document, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def response(self, document: object) -> tuple[int | None, str | None]:
        return self.choice([200] * 14 + [429, None]), self.text(document)

    def quotes(self) -> Iterator[tuple]:
        for seq in range(900):
            yield seq, self.time(), self.choice(ASSETS), self.choice(
                CURRENCIES
            ), self.choice(VALUES)
        for hour in range(2, 22):
            for i, asset in enumerate(["flat", "bitcoin", "ethereum"]):
                yield 2**40 + 3 * hour + i, at(hours=hour), asset, "usd", (
                    self.uniform(1, 2) if i else 1.0
                )

    def spot(self) -> dict:
        prices = {
            a: {c: self.choice(JSON_PRICES) for c in self.some(CURRENCIES, 0.6)}
            for a in self.some(ASSETS, 0.9)
        }
        return prices | {"status": "ok"}

    def history_responses(self) -> Iterator[tuple]:
        for i in range(900):
            points = [
                [
                    self.choice([0, 1_500, 2_000, -1, 1.5, "3", 2**62]),
                    self.choice(JSON_PRICES),
                ]
                for _ in range(3)
            ]
            body = {"prices": self.some([*points, [5], 7, None], 0.7)}
            pair = self.choice(ASSETS), self.choice(CURRENCIES)
            yield i, self.choice([None, *range(125)]), self.time(
                (0,)
            ), *pair, *self.response(body)

    def tick(self) -> dict:
        prices = {
            a: (self.choice(JSON_PRICES), self.choice([*JSON_PRICES, *[100] * 40]))
            for a in ASSETS
        }
        return json.loads(payloads.tick(**prices)) | dict.fromkeys(
            self.some(ASSETS, 0.05), 5
        )

    def gauges(self) -> dict:
        values = [
            *[1, -2.5, 3e-9, 0] * 8,
            "NaN",
            "Infinity",
            "-Infinity",
            "nan",
            "1",
            None,
            True,
        ]
        return {
            name: self.choice(values) for name in self.some([*GAUGES, "BTC_DIFF"], 0.7)
        }

    def messages(self, documents: list[dict]) -> Iterator[tuple]:
        # The first payload is invalid UTF-8.
        encoded = [
            b'{"a":"\xff"}',
            *(
                None if text is None else text.encode()
                for text in map(self.text, documents)
            ),
        ]
        records = self.with_copies(
            (self.choice([0, 0, 5]), self.time(), payload) for payload in encoded * 2
        )
        for offset, (partition, ts, payload) in zip(
            self.sample(range(30_000), len(records)), records
        ):
            yield 2**33 + offset, partition, ts, payload

    def txid(self) -> str:
        return f"{self.choice('tT')}{self.randrange(25)}"

    def summaries(self) -> list:
        entries = [
            payloads.make_tx_summary(
                self.txid(), self.choice([10, 25]), self.choice([0, 3, 100])
            )
            for _ in range(4)
        ]
        invalid = [
            None,
            5,
            {"txid": "t1"},
            entries[0] | {"fee": "1"},
            entries[0] | {"vsize": 1.0},
        ]
        return self.some(
            [*entries, entries[0], payloads.make_tx_summary("never fetched")], 0.7
        ) + self.some(invalid, 0.1)

    def detail_responses(self) -> Iterator[tuple]:
        for i in range(150):
            txid, fetched_at = self.txid(), self.time()
            block_time = int(fetched_at.timestamp()) + self.choice(
                [-5, 0, 600, 1_200, 1_201, 400_000]
            )
            block = {
                "block_height": self.randrange(4),
                "block_time": block_time,
                "block_hash": self.choice("xy"),
            }
            inputs = [
                payloads.make_tx_input(
                    self.txid(), self.randrange(2), 100, self.choice(ADDRESSES)
                )
                for _ in range(2)
            ]
            document = payloads.transaction(
                self.choice([txid, "another"]),
                fee=self.choice([10, 10, 25, 0, "10"]),
                weight=self.choice([0, 400, 401, 803]),
                vin=self.some(
                    [*inputs, inputs[0], inputs[1] | {"is_coinbase": True}], 0.35
                ),
                vout=self.some(
                    [
                        payloads.output(value, self.choice(ADDRESSES))
                        for value in (90, 0, 2**40)
                    ],
                    0.6,
                ),
                status={
                    "confirmed": self.random() < 0.6,
                    **dict(self.some(list(block.items()), 0.85)),
                },
            )
            yield i, txid, fetched_at, *self.response(document)

    def page(self) -> str | None:
        rows = [
            payloads.explorer_row(
                self.txid() + self.choice("xyz"),
                sender=(self.choice(ACCOUNTS), self.choice(LABELS)),
                recipient=(self.choice(ACCOUNTS), self.choice(LABELS)),
                block=self.choice([*range(8), " 9 ", "(pending)"]),
                amount=self.choice(
                    ["0.5 ETH", "2 ETH", "1e2 ETH", "5 wei", "0 ETH", "1,250 ETH"]
                ),
                method=self.choice(["Swap", " swap\xa0", "", "É"]),
                fee=self.choice(["0.25", "0.5", "2", "4", "NaN"]),
            )
            for _ in range(9)
        ]
        page = payloads.explorer_page(
            self.some([*rows, "<tr><td>short</td></tr>"], 0.8)
        )
        return self.choice([page] * 8 + [None, "Forbidden", payloads.explorer_page([])])

    def frame(self, depth: int = 3) -> dict:
        values = [1, -2.5, "text", "[{", True, None, [], [1, [None, "a"]]]
        nested = [self.frame(depth - 1), [self.frame(depth - 1)] * 2] if depth else []
        return {
            key: self.choice(values + nested)
            for key in self.some(["a", "A", "", "a.b", "~/*", "ü"], 0.3)
        }

    def log_entries(self) -> Iterator[tuple]:
        for seq in range(400):
            producer = self.choice("pP")
            run_id = f"{producer}/{self.choice([0, 0, self.randrange(30)])}"
            stage = self.choice(["send", "send", "send", "fetch", "uptime", "Send"])
            yield seq, self.time(), producer, run_id, stage, self.choice(
                [True, False, None]
            ), self.choice(VALUES)

    def samples(self) -> Iterator[tuple]:
        for seq in range(1_500):
            series_key = (
                self.choice(["kafka", "other"]),
                self.choice("iI"),
                self.choice(METRICS),
            )
            yield seq, self.time((0, 23, 24)), *series_key, self.choice(VALUES)
