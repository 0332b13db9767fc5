"""Small edge-case datasets with nulls, ties, duplicates, hot keys and malformed values.

All data is synthetic, including the names, keys, secrets and corrupted documents.
"""

import base64
import json
import math
from datetime import datetime, timedelta, timezone
from random import Random

from tests.support.secrets import AesGcm

START_TIME = datetime(2025, 3, 13, tzinfo=timezone.utc)

SPECIES = ["setosa"] * 4 + [
    None,
    "",
    "Setosa",
    "setosa ",
    'a/b=%2F, "×"\n',
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
LENGTHS = [1.5, 1.5, 3.5, 3.5, 5.55, 0.0, -0.0, 0.1 + 0.2, math.nan, math.inf, None]
FILE_NAMES = ["hot.txt"] * 6 + [
    None,
    "",
    ".",
    "..",
    "../x",
    "a/b",
    "nul\0",
    "é" * 128,
    "é" * 127,
]
FILE_NAMES += [
    "_h",
    ".h",
    "Hot.txt",
    "s p",
    "a%20b+c:[d]*?",
    'q"\\',
    "x.gz",
    "line\nbreak",
    "😀",
    "\uffee",
]
SECRETS = [
    "JBSWY3DPEHPK3PXP",
    "jbswy3dpehpk3pxp",
    " MFRGG=== \n",
    "MFRA",
    "A" * 102,
    "B" * 104,
    "C" * 128,
    "ME",
]
SECRETS += ["", "=", "MFR", "MFRG GZDF", "not-base32!", "MF=RA", "ßßßß"]
URIS = [
    "otpauth://totp/Acme:u1?secret=AAAA&issuer=Other",
    "otpauth://totp/Acme:u1?secret=MFRA",
    "otpauth://totp/u1?secret=GEZDGNBV&issuer=Acme",
    "otpauth://totp/u1?secret=bad!&issuer=Acme",
    "OTPAuth://hotp/u1?secret=%20aaaa+&issuer=",
    "otpauth:///totp//u1?secret=AAAA#x?issuer=Y",
    "otpauth://totp/A%20B:x+y%C3%A9?issuer=%zz&issuer=A+%26+B&%73ecret=ME==&secret=MFRA",
    "otpauth://totp/:Old Phone 😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀😀?&&secret=AAAA&x",
    "otpauth://?secret=AAAA&issuer=exactly+twenty+chars",
    "otpauth://totp/u1?secret=&secret=AAAA",
    "otpauth://totp/u1?secret&Secret=AAAA",
    "otpauth://totp/u1#?secret=AAAA",
    "otpauth://totp/100%?secret=AAAA",
    "otpauth://totp/u1?secret=AAAA\n",
    " otpauth://totp/u1?secret=AAAA",
    "https://example.com/u1?secret=AAAA",
    "otpauth://",
    "",
    None,
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    '"text"',
    "Sorry, no.",
    "{'a': 1}",
    '{"a": ',
    "{} and more",
    "{}{}",
]
INVALID_JSON_OBJECTS += ['{"a": NaN}', '{"a": [1,]}', '{},"seal":0}']
HTML_PAGES = [
    None,
    "",
    " <p> \n </p>",
    "plain a < b & c > d",
    '<!DOCTYPE html><HTML xml:lang="no" data-x=" lang=no" LANG=\'en-GB\'><!---->'
    "<TITLE> A &amp;lt; B </TITLE>x<title>2</title>",
    '<html lang=de><!-- <title>no</title> --><script>var t="</p>";</SCRIPT >'
    '<a href="a>b">link</a><br/>&copy;&#x41;&#66;',
    '<html lang=""><title></title><style media="x">p{}</style><p>open <b>bold<scripture>kept</scripture>',
    "<html><head></head><body><p>it's &nosuch; &amp &euro;</p></body></html>",
]


def generate_datasets(spark, seed=7):
    """Generate the rows of every dataset, keyed by dataset name."""
    random = Random(seed)
    centroids = [[random.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    texts = _random_texts(random)
    return {
        "specimens": [_random_specimen(random) for _ in range(300)],
        "specimen_updates": _add_duplicates(
            random,
            [_random_specimen_update(random, update_id) for update_id in range(120)],
        ),
        "specimen_changes": _add_duplicates(random, _random_changes(random)),
        "employee_writes": _log(random, 300, _random_employee),
        "todo_requests": _log(random, 900, _random_todo_request),
        "upload_log": _log(random, 500, _random_upload_event),
        "vault_files": _random_vaults(random, AesGcm(spark)),
        "vault_events": _log(random, 900, _random_vault_event),
        "team_notes": _log(
            random,
            60,
            lambda random: (
                random.choice([_random_note(random), _random_note(random), *texts[:4]]),
            ),
        ),
        "graph_replies": _log(random, 400, _random_graph_reply),
        "passages": [
            _random_passage(random, passage_id, centroids)
            for passage_id in random.sample(range(2000), 700)
        ],
        "questions": _log(
            random, 60, lambda random: _random_topic_fields(random, centroids)
        ),
        "pages": [
            (page_id, f"https://example.com/{page_id}", html)
            for page_id, html in enumerate(HTML_PAGES + texts)
        ],
        "documents": [
            (doc_id, text, "en", "test", 0) for doc_id, text in enumerate(texts)
        ],
        "benchmark": list(
            enumerate(
                [
                    None,
                    "",
                    "?!",
                    "{context} %s $1",
                    "plain link",
                    "alpha beta",
                    "İi ΟΔΟΣ",
                ]
            )
        ),
    }


def _random_timestamp(random):
    return START_TIME + timedelta(
        hours=6 * random.randrange(24),
        seconds=random.choice([0, 0, 19.5, 20, 25, 29.999, 30]),
    )


def _add_duplicates(random, rows):
    rows = rows + random.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    return random.sample(rows, len(rows))


def _log(random, num_events, make_payload):
    return _add_duplicates(
        random,
        [
            (3 * i, _random_timestamp(random), *make_payload(random))
            for i in range(num_events)
        ],
    )


def _random_specimen(random):
    return (*random.choices(LENGTHS, k=4), random.choice(SPECIES))


def _random_specimen_update(random, update_id):
    species = random.choice([*SPECIES, "new", "new"])
    return (
        update_id,
        *random.choices(LENGTHS, k=3),
        species,
        random.choice(["new_batch", "", None]),
    )


def _random_changes(random):
    states = [
        (1.0, 3.5, None, math.nan, "setosa"),
        (None,) * 5,
        *(_random_specimen(random) for _ in range(4)),
    ]
    rows = []
    for version in range(2, 32):
        branches = random.choices(
            ["main", "main", "etl_dev", "Main", "late"][: max(2, version // 3 + 1)], k=2
        )
        for row_id in random.sample(range(40), 9):
            branch = random.choice(branches)
            op = random.choice(["insert", "update", "update", "delete", "DELETE"])
            # From the earliest possible fork, main and etl_dev change disjoint rows so they merge without conflicts.
            if version < 6 or branch != ("main" if row_id < 12 else "etl_dev"):
                rows.append(
                    (
                        row_id,
                        version,
                        branch,
                        _random_timestamp(random),
                        op,
                        *random.choice(states),
                    )
                )
    return rows + [
        (row_id, 40, "emptied", START_TIME, "delete", *states[1])
        for row_id in range(40)
    ]


def _random_employee(random):
    return (
        random.choice([1, 1, 1, 2, None, random.randrange(30)]),
        random.choice(["Zofemi Dravulek", "zofemi dravulek", "", None]),
        random.choice([2**31 - 1, -1, 0, None, random.randrange(10**5)]),
        random.choice(["Software", "Software", "software ", "", "HR", None]),
        random.choice(["a@example.com", "é😀", "", None]),
        random.choice(["+999 1", "", None]),
    )


def _random_todo_request(random):
    return (
        random.choice(
            ["create"] * 3 + ["update"] * 6 + ["delete", "delete", "UPDATE", None]
        ),
        random.choice([1, 1, None, random.randrange(-3, 40), random.randrange(200)]),
        random.choice([None, "", "same", f"task {random.random()}"]),
        random.choice([True, True, False, None]),
    )


def _random_upload_event(random):
    contents = [None, b"", b"same", b"same", random.randbytes(random.randrange(300))]
    files = [
        (random.choice(FILE_NAMES), random.choice(contents))
        for _ in range(random.randrange(6))
    ]
    return (
        random.choice(["hot", "hot", "Hot", "", f"client {random.randrange(15)}"]),
        random.choice(["upload"] * 6 + ["connect", "connect", "disconnect", "ping"]),
        random.choice([files] * 6 + [None, [None, *files]]),
    )


def _random_vaults(random, gcm):
    def encode_base64(data):
        return base64.b64encode(data).decode()

    def make_account(key):
        encrypted_secret = gcm.seal(
            random.choice(SECRETS).encode(), key, random.randbytes(12)
        )
        names = [
            {"issuer": "Acme", "account_name": "u1"},
            {"issuer": "Acme:Acme", "account_name": "u1"},
            {},
        ]
        names += [
            {"issuer": None, "account_name": '"é"\n' + "😀" * 22, "icon": [1]},
            {"issuer": "n" * 19},
        ]
        return {
            **random.choice(names),
            "encrypted_secret": encode_base64(encrypted_secret),
        }

    def make_body(accounts):
        return json.dumps(
            {"salt": encode_base64(random.randbytes(16)), "accounts": accounts},
            indent=2,
        )

    keys = [random.randbytes(32) for _ in range(12)]
    files = [
        (key, make_body([make_account(key) for _ in range(size)]))
        for key, size in zip(keys, [60, *range(11)])
    ]
    key = keys[0]
    valid_account = make_account(keys[0])
    files.insert(1, (key, None))
    files += [
        (wrong_key, make_body([valid_account]))
        for wrong_key in (None, key[:16], keys[1])
    ]
    files += [
        (key[:16], make_body([make_account(key[:16])])),
        (None, None),
        (key[:31], make_body([])),
    ]
    invalid_accounts = [
        None,
        {},
        "text",
        make_account(keys[1]),
        {**valid_account, "issuer": 5},
    ]
    invalid_secrets = (
        encode_base64(bytes(27)),
        encode_base64(bytes(28)),
        "",
        "abc",
        "!!AA",
        "A===",
    )
    invalid_accounts += [{"encrypted_secret": text} for text in invalid_secrets]
    files += [(key, make_body([valid_account, entry])) for entry in invalid_accounts]
    documents = [
        {},
        {"accounts": None},
        {"accounts": {}},
        {"accounts": [valid_account]},
        {"salt": "a b=", "accounts": [valid_account]},
    ]
    files += [
        (key, text)
        for text in (
            *map(json.dumps, documents),
            *INVALID_JSON_OBJECTS,
            make_body([valid_account, valid_account])[:-9],
        )
    ]
    return [(vault_id, *file) for vault_id, file in enumerate(files)]


def _random_vault_event(random):
    event_type = random.choice(["view", "view", "view", "add", "add", "View"])
    return (
        random.choice([0, random.randrange(12), random.randrange(60)]),
        event_type,
        random.choice(URIS),
    )


def _random_texts(random):
    tokens = [
        "alpha",
        "Beta",
        "İi",
        "ΟΔΟΣ",
        "x²½٣",
        "é",
        "a_b-c",
        "😀😀",
        "w" * 190,
        "\u00a0",
        "\x1c",
        "\u3000",
    ]

    def make_text(length, separators):
        return "".join(
            random.choice(tokens) + random.choice(separators) for _ in range(length)
        )

    mixed_texts = [
        make_text(length, [" "] * 30 + ["\n", "\n\n", "\n\n\n", "  ", ""])
        for length in (400, 5, 60, 900)
    ]
    long_words = "a" * 1000, "😀" * 2500, "x " + "y" * 999
    return [
        None,
        *mixed_texts,
        "",
        " \n\n\u2003",
        "?!",
        *long_words,
        make_text(200, [" "]),
        mixed_texts[0],
    ]


def _random_note(random):
    names = [
        "Ann",
        "Ann Lee",
        "Émile Ñ-x",
        "Ωmega",
        "ann",
        "R2",
        "Big\u00a0 Co",
        "O'Neil",
    ]
    verbs = [
        "reports to",
        "works on",
        "manages",
        "reports\nto",
        "never reports to",
        "Manages",
    ]
    sentences = [
        f"{random.choice(names)} {random.choice(verbs)} {random.choice(names)}"
        for _ in range(8)
    ]
    return random.choice([". ", ".", " .\n"]).join(sentences + sentences[:2])


def _random_graph_reply(random):
    if random.random() < 0.15:
        payloads = [
            {"nodes": {}},
            {"nodes": ""},
            {"nodes": ["Ann"]},
            {"nodes": [{"id": 5}]},
            {},
            {"nodes": None},
        ]
        payloads += [
            {"relationships": [{"src": "a", "rel": ["r"], "dst": "b"}]},
            {"Nodes": [{"id": "a"}]},
        ]
        return (random.choice([*INVALID_JSON_OBJECTS, *map(json.dumps, payloads)]),)
    names = [
        "Ann Lee",
        "ann_lee",
        " ANN \u00a0LEE_",
        "Ann-Lee",
        "Änn Lee",
        "_",
        " ",
        "",
        None,
        "😀",
        "\uffee",
    ]
    index = random.randrange(40)
    isolated_id = f"alone {random.randrange(30)}"
    nodes = [
        {"id": name, "type": random.choice(["Person", "Team", "", None])}
        for name in random.sample(names, 2)
    ]
    triples = [
        (f"chain {index}", "REPORTS_TO", f"chain {index + 1}"),
        (f"ring {index % 7}", "REPORTS_TO", f"ring {(index + 1) % 7}"),
        (
            f"web {index}",
            "REPORTS_TO",
            f"web {random.choice([index * index % 40, index // 2])}",
        ),
        (f"spoke {random.randrange(150)}", "WORKS_ON", "hub"),
        (
            random.choice(names),
            random.choice(["REPORTS_TO", "reports_to", "", None]),
            random.choice(names),
        ),
    ]
    edges = [
        dict(zip(("src", "rel", "dst"), triple))
        for triple in random.choices(triples, k=3)
    ]
    nodes += random.choice(
        [
            [None],
            [{"id": isolated_id, "score": 0.5}],
            [{"id": isolated_id, "type": "__Entity__"}],
            nodes,
        ]
    )
    nodes += [
        {"id": f"chain {index}", "type": random.choice(["Person", "Lead", "Team"])}
    ]
    return (
        json.dumps(
            {"nodes": nodes, "relationships": edges + random.choice([[], [None], [{}]])}
        ),
    )


def _random_topic_fields(random, centroids):
    topic = random.randrange(len(centroids))
    vector = [round(64 * random.gauss(mean, 0.25)) / 64 for mean in centroids[topic]]
    text = (
        " ".join(
            random.choice(["the", f"topic{topic}word{random.randrange(12)}"])
            for _ in range(14)
        )
        + "."
    )
    if random.random() < 0.15:
        invalid_vectors = [
            [value, *vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
        ]
        vector = random.choice([None, [], vector[:48], *invalid_vectors, [0.0] * 64])
    elif random.random() < 0.2:
        vector, text = [
            round(64 * mean) / 64 for mean in centroids[0]
        ], "topic0word1 topic0word2 footer"
    text = (
        random.choice([None, "", " \n", "{question} %s $1"])
        if random.random() < 0.08
        else text
    )
    return (
        random.choice(["en", "en", "EN", "de", "É", "é", "any", "", None]),
        text,
        vector,
    )


def _random_passage(random, passage_id, centroids):
    source = random.choice(["hot", None, f"page {random.randrange(40)}"])
    return (
        passage_id,
        source,
        START_TIME + timedelta(random.randrange(3)),
        random.randrange(5),
        *_random_topic_fields(random, centroids),
    )
