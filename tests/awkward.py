"""Random low-cardinality tables in which ties, duplicates and edge cases are frequent.

All data is synthetic, including the deliberately malformed headers and JSON.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from postroom.functions.times import DAY_MS, MINUTE_MS
from postroom.schemas import ADDRESS_HEADERS, DERIVED_COLUMNS
from postroom.snapshot import AS_OF_MS

HOSTS = (
    "home.example east.home.example acme.example acne.example acm.example acmme.example"
    " amce.example shop.x.co.test localhost 192.0.2.7 1.2.3.4567.relay.test 9cme.example"
).split()
LOCAL_PARTS = [
    "ann",
    "Ann",
    "ann+x",
    "ann+x+y",
    "bo",
    "cy",
    "di",
    "ed",
    "o’neil",
    "+tag",
]
ADDRESS_FORMATS = [
    "{}",
    "Ann Lee <{}>",
    '"Lee, \\"Bo\\" <x@y.test>" <{}>',
    "{} (desk (2, (east)))",
    "\r\n\t< {} >\x0b",
    '"灯笼" (a "(" b) <{}>',
]
MALFORMED_HEADERS = [
    None,
    "",
    " ",
    "Team: a@a.test;",
    "Ann <a@a.test",
    "o'neil@a.test",
    "a@a.test,",
]
LABELS = [
    *(
        "INBOX",
        "UNREAD",
        "UNREAD",
        "SENT",
        "DRAFT",
        "SPAM",
        "IMPORTANT",
        "Label_1",
        "Étiquette",
    ),
    *("CATEGORY_SOCIAL", "CATEGORY_UPDATES", "inbox", " INBOX", "UNSENT", ""),
]
SUBJECTS = [
    *(
        None,
        "",
        " ",
        "Re: re:FWD: Order 12",
        "order  345\t",
        "URGENT",
        "Not urgent at all",
    ),
    *(
        "İÉ Größe ١٢",
        'say "hi", \\"then\\',
        "two\r\nlines\n",
        "lone\rreturn",
        "#1",
        "fw:",
        '""',
    ),
]
TIMESTAMPS_MS = [None, 0, -1, -1000, -DAY_MS - 500, AS_OF_MS + 2000 * DAY_MS]
NUMERIC_STRINGS = [
    None,
    "",
    "soon",
    " 17\n",
    "+5",
    "-0",
    "1e3",
    "12.0",
    "9" * 19,
    "١٢",
    "\x015",
]
DATE_HEADERS = [
    "Tue, 4 Oct 2022 16:37:20 +0800",
    " 29 FEB 2024\t00:00:00 -0330 (NST) ",
    "xyz, 01 jan 1969 23:59:59 gmt",
    "10 Mar 2024 02:30:00 -0030",
    "29 Feb 2023 10:00:00 +0000",
    "1 Jan 2024 24:00:00 GMT",
    "1 Jan 2024 10:60:00 GMT",
    "1 Jan 2024 10:00:60 GMT",
    "0 Jan 2024 10:00:00 GMT",
    "1 Jan 2024 10:00:00 EST",
    "2024-01-01",
    None,
]
FILENAMES = [None, "", "a.PDF", "b.pdf", "archive.tar.gz", "README", "dot.", "É.ÉXT"]
UNSUBSCRIBE_LINKS = [
    "<mailto:a@x>",
    "<MAILTO:b@x>",
    "<https://x.test/1>",
    "<http://x.test/2>",
    "<ftp:x>",
]
CHANGE_TYPES = ["labelAdded", "labelRemoved"] * 6 + [
    "messageAdded",
    "messageDeleted",
    "other",
    None,
]
UNREADABLE_DOCUMENTS = [
    None,
    "",
    "{}",
    "null",
    "[]",
    "<html>",
    '{"error": {"code": 503}}',
    '{"error": null}',
]


class _EdgeCaseGenerator(Random):
    def often(self, default, alternatives: list, probability: float = 0.8):
        return default if self.random() < probability else self.choice(alternatives)

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def msg_id(self) -> str | None:
        return self.often(
            f"m{self.randrange(340, 460)}", [None, "", "m399", "m450", "M350"]
        )

    def thread_id(self) -> str | None:
        return self.often(f"t{self.randrange(70)}", [None, "", "t0", "t0", "t0"], 0.6)

    def time(self) -> int | None:
        days = self.choice([0, 6, 7, 8, 35, 36, 179, 180, 181, 215, 360])
        offset_ms = self.choice(
            [0, 0, -1, 1, 432_000, 30 * MINUTE_MS, 60 * MINUTE_MS + 1]
        )
        return self.often(AS_OF_MS - days * DAY_MS + offset_ms, TIMESTAMPS_MS, 0.9)

    def instant(self) -> datetime | None:
        offset = timedelta(
            minutes=15 * self.randint(-4, 4), microseconds=self.randint(-1, 1)
        )
        return self.often(datetime(2024, 7, 8, tzinfo=UTC) + offset, [None], 0.9)

    def header(self, max_addresses: int = 3) -> str | None:
        addresses = (
            f"{self.choice(LOCAL_PARTS)}@{self.often(HOSTS[0], HOSTS, 0.5)}"
            for _ in range(self.randint(1, max_addresses))
        )
        formatted = ",".join(
            self.choice(ADDRESS_FORMATS).format(address) for address in addresses
        )
        return self.often(formatted, MALFORMED_HEADERS)

    def sender(self) -> str | None:
        return self.choice(["Ann <ann@acme.example>", self.header(1), self.header(2)])

    def labels(self) -> list | None:
        return self.often(self.some([*LABELS, None], 5), [None])

    def email(self, number: int) -> dict:
        row = {
            "msg_id": f"m{number}",
            "msg_thread_id": self.thread_id(),
            "label_ids": ",".join(self.some(LABELS, 5)),
            **{f"raw_{name}": self.header() for name in ADDRESS_HEADERS},
            "raw_from": self.sender(),
            "date_ts": self.time(),
            "raw_subject": self.choice(SUBJECTS),
            "size_est": self.choice([None, 0, 7, 7, 5000]),
            "history_id": self.choice([None, 150]),
            **dict.fromkeys(DERIVED_COLUMNS, self.often("", ["left@over.test"])),
        }
        newsletter_fields = {
            "raw_from": "news@letter.test",
            "label_ids": self.often("UNREAD", [""], 0.9),
        }
        if number < 8:
            row |= {
                "raw_from": "pay@acm.test",
                "label_ids": "Label_1",
                "date_ts": number or None,
            }
        return self.often(row, [row | newsletter_fields], 0.95)

    def payload(self) -> dict | None:
        def generate_message_ids(max_count: int) -> str:
            return " <<".join(
                f"<{self.randrange(150)}@x>" for _ in range(self.randint(1, max_count))
            )

        values = {
            "From": self.sender(),
            "To": self.header(),
            "Cc": self.header(),
            "Subject": self.choice(SUBJECTS),
            "Date": self.choice(DATE_HEADERS),
            "Message-ID": self.often(generate_message_ids(2), ["<0@x>", "<>"]),
            "In-Reply-To": self.often(generate_message_ids(1), ["<0@x>", "none"], 0.6),
            "References": self.often("", [generate_message_ids(3)], 0.9),
            "List-Unsubscribe": ", ".join(self.some(UNSUBSCRIBE_LINKS, 2)),
            "X-Ünknown": "",
        }
        names = [*values, *self.some(list(values), 2)]
        self.shuffle(names)
        headers = [
            {
                "name": self.often(
                    name, [name.upper(), name.lower(), f"{name} ", None]
                ),
                "value": self.often(values[name], [None], 0.95),
            }
            for name in names
        ]
        sections = [
            {
                "mime_type": self.choice([None, "Text/Plain", "text/plain"]),
                "filename": filename,
                "body_size": self.choice([None, 3, 9]),
            }
            for filename in self.some(FILENAMES, 3)
        ]
        full_payload = {
            "headers": self.often(headers, [[None, *headers]]),
            "sections": [*sections, None],
        }
        return self.often(full_payload, [None, {}, {"headers": []}], 0.9)

    def message(self) -> dict | None:
        fields = {
            "id": self.msg_id(),
            "threadId": self.thread_id(),
            "labelIds": self.labels(),
            "payload": self.payload(),
            "sizeEstimate": self.choice([4999, 5000, 5000, None]),
            "historyId": self.choice(NUMERIC_STRINGS),
            "internalDate": self.often(str(self.time()), NUMERIC_STRINGS),
            "ID": "ignored",
        }
        return self.often(
            {k: v for k, v in fields.items() if self.random() < 0.95}, [None], 0.97
        )

    def landed(self, document: dict) -> dict:
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            f"{text}}}",
            f"{text} x",
            f"[{text}]",
        ]
        return {
            "run_id": self.randrange(3),
            "landed_at": self.instant(),
            "doc": self.often(
                text, [*UNREADABLE_DOCUMENTS, *malformed, f" {text}\n"], 0.7
            ),
        }

    def batch(self, number: int) -> dict:
        parts = [
            {
                "statusCode": self.often("200", ["429", "500", "200 ", None]),
                "body": self.message(),
            }
            for _ in range(self.randint(0, 6))
        ]
        parts = self.often(parts, [[None, 5, *parts]])
        return {"batch_id": number, **self.landed({"parts": parts})}

    def thread(self, number: int) -> dict:
        messages = [self.message() for _ in range(self.randint(0, 5))]
        return {
            "doc_id": number,
            **self.landed({"id": self.thread_id(), "messages": messages}),
        }

    def page(self, number: int) -> dict:
        tokens = [None, "", "a", "b"]
        document = {
            "messages": [{"id": self.msg_id()} for _ in range(self.randint(0, 12))],
            "threads": [{}, *({"id": self.thread_id()} for _ in range(5))],
            "nextPageToken": self.choice(tokens),
        }
        return {
            "page_id": number,
            "kind": self.choice(["messages", "messages", "threads", "drafts"]),
            "page_token": self.choice(tokens),
            **self.landed(document),
            "run_id": self.often(self.randrange(3), list(range(30)), 0.5),
        }

    def fetch(self, number: int) -> dict:
        return {
            "fetch_id": number,
            "fetched_at": self.instant(),
            "msg_id": self.msg_id(),
            "thread_id": self.often(self.thread_id(), [None], 0.6),
            "label_ids": self.labels(),
            "payload": self.payload(),
            "size_estimate": self.choice([None, 10, 200]),
            "history_id": self.choice(NUMERIC_STRINGS),
            "internal_date": self.often(str(self.time()), NUMERIC_STRINGS),
        }

    def change(self, number: int) -> dict:
        return {
            "history_id": number,
            "changed_at": self.instant(),
            "msg_id": self.often(self.msg_id(), ["m341"], 0.66),
            "change_type": self.choice(CHANGE_TYPES),
            "label_ids": self.labels(),
        }

    def feed(self, make_row, count: int) -> list[dict]:
        rows = [make_row(number) for number in range(count)]
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a snapshot, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    emails = [generator.email(number) for number in range(400)]
    legacy_emails = [
        generator.often(row, [row | {"raw_cc": None}]) for row in emails[360:380]
    ]
    return {
        "emails": emails,
        "emails_v1": legacy_emails
        + [generator.email(number) for number in range(380, 420)],
        "listing_pages": generator.feed(generator.page, 80),
        "batch_responses": generator.feed(generator.batch, 70),
        "thread_documents": generator.feed(generator.thread, 90),
        "fetched_messages": generator.feed(generator.fetch, 250),
        "history_records": generator.feed(generator.change, 400),
        "mail_labels": [
            {"label_id": "INBOX", "label_name": "INBOX", "label_type": "system"},
            {"label_id": "Label_1", "label_name": None, "label_type": "user"},
            {"label_id": "Label_2", "label_name": "Unused", "label_type": "user"},
        ],
    }
