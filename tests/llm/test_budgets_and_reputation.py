"""Token budgets and host reputations against plain versions, on random made-up rows."""

import random
from collections import Counter, defaultdict

import pytest

from chemtidy.llm import mixing, url_filter


def plain_budgets(leaves, weights, powers, total, epochs):
    """``leaves``: tokens by (domain, lang, source). Full children leave the rest to their siblings until nobody fills up."""
    levels = ["domain", "lang", "source"]
    everywhere = Counter()
    for names, supply in leaves.items():
        everywhere.update({(level, name): supply for level, name in zip(levels, names)})
    out = {}

    def share(start, given):
        if len(start) == len(levels):
            out[start] = given
            return
        level, supply = levels[len(start)], Counter()
        for names, tokens in leaves.items():
            if names[:len(start)] == start:
                supply[names[len(start)]] += tokens
        named = {c: w for c, w in weights.get(level, {}).items() if c in supply}
        base = {c: everywhere[level, c] ** powers[level] if level in powers else n for c, n in supply.items() if c not in named}
        weight = named | {c: max(1 - sum(named.values()), 1e-9) * x / sum(base.values()) for c, x in base.items()}
        open_, got = set(supply), {}
        while open_:
            heavy = sum(weight[c] for c in open_)
            full = {c for c in open_ if supply[c] * epochs <= weight[c] / heavy * given * (1 + 1e-9)}
            if not full:
                got |= {c: weight[c] / heavy * given for c in open_}
                break
            got |= {c: supply[c] * epochs for c in full}
            given -= sum(supply[c] * epochs for c in full)
            open_ -= full
        for child, budget in got.items():
            share((*start, child), budget)

    share((), min(total, sum(leaves.values()) * epochs))
    return out


@pytest.mark.parametrize("seed, part, epochs", [(1, 0.3, 2), (2, 1.0, 2), (3, 1.7, 2), (4, 5.0, 3), (5, 0.9, 1)])
def test_budgets_against_plain_recursion(spark, seed, part, epochs):
    draw = random.Random(seed)
    leaves = {(d, x, s): draw.randint(1, 10 ** draw.randint(1, 5)) for d in "ab" for x in ("en", "de", "") for s in "xyz" if draw.random() < 0.8}
    weights, powers = {"domain": {"a": 0.2, "absent": 0.1}, "lang": {"en": 0.55, "de": 0.3}}, {"source": 0.5}
    total = part * sum(leaves.values())
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, supply long")
    found = mixing.leaf_budgets(table, ["domain", "lang", "source"], weights, powers, total, epochs).collect()
    want = plain_budgets(leaves, weights, powers, total, epochs)
    assert {(r.domain, r["lang"], r.source): r.budget for r in found} == pytest.approx(want, rel=1e-6)


def test_leaves_read_whole_epochs_and_a_prefix(spark):
    draw = random.Random(8)
    rows = [(i, " ".join(["w"] * draw.randint(1, 60)), draw.choice(["en", "en", "de", None]), draw.choice("xyz")) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    size, leaf = {}, {}
    for i, text, lang, source in rows:
        size[i], leaf[i] = len(text.split()), ("note", lang or "", source)
    supply = Counter()
    for i, n in size.items():
        supply[leaf[i]] += n
    total = 0.8 * sum(supply.values())
    budget = plain_budgets(supply, mixing.WEIGHTS, mixing.POWERS, total, mixing.EPOCHS)
    times = Counter(r.doc_id for r in mixing.mixed(docs, total=total).select("doc_id").collect())
    for name in supply:
        own = [i for i in size if leaf[i] == name]
        assert {times[i] for i in own} <= {int(budget[name] / supply[name] + 1e-9) + k for k in (0, 1)}
        assert sum(times[i] * size[i] for i in own) == pytest.approx(budget[name], abs=60)


def plain_blocked(outcomes, most, deviations):
    """Hosts blocked by their posterior, all under suffixes of one name."""
    known = [(h, b) for h, b in outcomes if h is not None and b is not None]
    parts = lambda host, k: ".".join(host.split(".")[-k:]) if k else ""
    mean = {"": (sum(b for _, b in known) + 1) / (len(known) + 2)}
    for up, level in ((0, 1), (1, 2), (2, 9)):
        n, bad, above = Counter(), Counter(), {}
        for host, is_bad in known:
            name = parts(host, level)
            n[name] += 1
            bad[name] += is_bad
            above[name] = mean[parts(host, up)]
        seen = sum(n[x] * (bad[x] / n[x] - above[x]) ** 2 / max(above[x] * (1 - above[x]), 1e-6) for x in n)
        alike = (seen - len(n)) / sum(v - 1 for v in n.values())
        strength = 1 / min(max(alike, 1e-3), 0.5) - 1
        mean = {x: (bad[x] + strength * above[x]) / (n[x] + strength) for x in n}
    return {x for x, m in mean.items() if m - deviations * (m * (1 - m) / (n[x] + strength + 1)) ** 0.5 > most}


def test_reputation_against_plain_posteriors(spark):
    draw = random.Random(4)
    share = defaultdict(lambda: draw.choice((0.02, 0.1, 0.5, 0.95)))
    hosts = [f"{a}.site{k}.{end}" for k in range(25) for a in ("www", "m", "shop") for end in ("org", "info")]
    outcomes = [(h, draw.random() < share[h.split(".", 1)[1]]) for h in hosts for _ in range(draw.randint(1, 30))] + [(None, True), ("m.site1.org", None)]
    pages = [(i, f"https://{h.upper()}/x") for i, h in enumerate(hosts + ["unknown.org"])] * 2 + [(None, None)]
    found = url_filter.judged_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "host string, bad boolean"), {})
    blocked = plain_blocked(outcomes, 0.3, 1.645)
    assert 10 < len(blocked) < len(hosts) - 10
    got = Counter((r.page_id, r.host, r.verdict) for r in found.collect())
    want = Counter((i, h, "block" if h in blocked else "allow") for i, h in enumerate(hosts + ["unknown.org"]) for _ in range(2))
    assert got == want + Counter([(None, "", "allow")])
