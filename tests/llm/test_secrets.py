"""The secret scan against plain patterns and plain search. All credentials are made up for these tests."""

import hashlib
import itertools
import math
import random
import re

import pytest

from chemtidy.llm import secrets

RANKS = {"required": 40, "correct": 900, "horse": 700, "dragon": 500, "word": 90}
PIECES = ["password", "PassWord", "toKen", "api_key", "apikey", "ſecret", "secret", ":", " = ", '"', "'", " ", "\n", "abc", "hunter2", "AKIA", "A1B2C3D4E5F6G7H8",
          "0123456789abcdef", "deadbeef", "é", "x.y/z+_=-", "required", "is ", "Zq8#vT!m2^Lw"]


def plain_base(text):
    out = []
    kinds = [("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for n, (kind, pattern, group, least) in enumerate(kinds):
        out += [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [x[2] for x in sorted(out)]


def test_scan_against_plain_patterns(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 40))) for _ in range(800)] + [None, "", " ", "é" * 100_000 + "token=abcdef", "token: " + "ab" * 50_000]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "token=abcdef", 1), (3, texts[4], 1)]
    found = secrets.scanned(spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(3), RANKS).collect()
    assert len(found) == len(rows)
    held = {(r.doc_id, r.base_sha256, r.spans.count("guess")) for r in found}
    for doc, text, _ in rows:
        base = plain_base(text or "")
        own = [r for r in found if r.doc_id == doc and r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()]
        assert own, text
        assert [own[0].n_assign, own[0].n_access, own[0].n_hex] == [sum(x.startswith(k) for x in base) for k in ("assign", "access", "hex")]
        assert [x for x in own[0].spans.split(",") if x and not x.startswith("guess")] == base
    assert any(n for *_, n in held)


def test_values_are_secrets_if_hard_to_guess():
    def kinds(text):
        return [kind for *_, kind in secrets.secret_spans(text, RANKS, 10)]
    assert kinds("the password is Zq8#vT!m2^Lw now") == ["guess"]
    assert kinds("passphrase: Zq8#vT!m2^Lw") == ["guess"]
    for easy in ("required", "20240131", "aaaaaaaaaaaa", "qwertyuiop", "abcdefghij", "dragon1999", "r3quir3d"):
        assert kinds(f"the password is {easy}.") == []
    assert kinds("a compass is Zq8#vT!m2^Lw") == []
    assert kinds("password = Zq8#vT!m2^Lw") == ["guess"]  # the pattern's own value is too short


@pytest.mark.parametrize("seed", range(3))
def test_cost_is_the_least_of_all_segmentations(seed):
    """Words and single characters only, in an alphabet where nothing else applies."""
    draw = random.Random(seed)
    ranks = {"".join(draw.choices("zpq", k=n)): draw.randint(1, 5000) for n in (3, 3, 4, 5, 3, 4)}

    def price(part):
        return min(len(part) * math.log10(26), math.log10(ranks[part] + 1) if part in ranks else math.inf)

    for _ in range(60):
        value = "".join(draw.choices("zpq", k=8))
        if any(value[i:i + u] == value[i + u:i + 2 * u] for u in range(1, 5) for i in range(9 - 2 * u)):
            continue
        cuts = (tuple(itertools.compress(range(1, 8), bits)) for bits in itertools.product((0, 1), repeat=7))
        best = min(sum(price(value[a:b]) + math.log10(2) for a, b in zip((0, *c), (*c, 8))) for c in cuts)
        assert secrets.guess_cost(value, ranks) == pytest.approx(best)
        assert secrets.guess_cost(value, ranks, 3) >= min(best, 3) - 1e-9


def test_common_words_are_counted_in_all_texts(spark):
    docs = spark.createDataFrame([("The the cat",), ("a cat, the dog",), (None,), ("x" * 30,)], "text string")
    assert secrets.common_words(docs) == {"the": 1, "cat": 2, "dog": 3}
    assert secrets.common_words(docs.limit(0)) == {}
