"""Secret spans against a plain search with patterns and counted windows."""

import collections
import hashlib
import math
import random
import re
import string

from civicmart.llm import secrets


def _entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in collections.Counter(text).values())


def _is_random(text):
    bits = next(bits for kind, bits in secrets.MIN_ENTROPY.items() if re.fullmatch(kind, text))
    peak = max(_entropy(text[i : i + secrets.WINDOW]) for i in range(len(text) - secrets.WINDOW + 1))
    return peak >= bits - 1e-9 and not any(re.search(pattern, text) for pattern in secrets.ALLOWED)


def _expected(text):
    base = [("assign", m) for m in re.finditer(secrets.ASSIGNMENT, text) if len(m[1]) >= 12]
    base += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    base += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    overlaps = lambda m: any(k.start() < m.end() and m.start() < k.end() for _, k in base)
    found = [("random", m) for m in re.finditer(secrets.CANDIDATE, text) if _is_random(m[0]) and not overlaps(m)]
    written = lambda spans: ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind, m in sorted(spans, key=lambda s: (s[1].start(), secrets.KINDS.index(s[0])))
    )
    counts = [sum(kind == k for k, _ in base) for kind in ("assign", "access", "hex")]
    return (*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + found))


def test_document_secrets_equal_a_plain_search(spark, tmp_path):
    # made-up credentials between made-up words
    rng = random.Random(8)
    chars = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    makers = [
        lambda: f"{rng.choice(['password', 'my_SECRET', 'api-key', 'ApiKey', 'token'])}{rng.choice(['=', ' : ', '\" = \"', '  '])}{chars(string.ascii_letters + './', 9, 30)}",
        lambda: "AKIA" + chars(string.ascii_uppercase + string.digits, 10, 20),
        lambda: chars("0123456789abcdef", 12, 40),
        lambda: chars(string.ascii_letters + string.digits + "+/_=-", 15, 60),
        lambda: chars(string.digits, 15, 30),
        lambda: chars(string.ascii_uppercase, 15, 40),
        lambda: chars("ab", 20, 30),
        lambda: "é𓀀 漢字\n",
    ]
    text = lambda n: rng.choice([" ", "", ". "]).join(rng.choice(makers)() for _ in range(n))
    texts = [text(rng.randint(1, 12)) for _ in range(300)] + [text(3000), None, "", " ", "a" * 5000]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x"), (None, texts[1], None, None)]
    # the last two columns carry names that the operator uses inside
    docs = spark.createDataFrame(rows, "doc_id long, text string, hex int, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter((i, *_expected(t or "")) for i, t, *_ in rows)


def test_most_random_strings_are_found(spark):
    rng = random.Random(9)
    classes = [string.digits, "0123456789ABCDEF", string.ascii_letters, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits]
    rows = [(c, "".join(rng.choices(alphabet, k=20))) for c, alphabet in enumerate(classes) for _ in range(200)]
    spans = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("size(random) + size(hex) > 0")
    assert all(r["count"] >= 176 for r in spans.groupBy("doc_id").count().collect())
