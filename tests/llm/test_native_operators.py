"""Host rules, shards, mixes and URL filters against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from reportlens.llm import curriculum, host_rules, sharding, url_filter


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _rule_counts(text):
    words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_rule_counts_match_plain_python(odd_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = host_rules.judge_documents(odd_docs).select("row.text", *columns, "kept").collect()
    assert len(found) == odd_docs.count()
    for row in found:
        assert tuple(row[1:7]) == _rule_counts(row["text"]), row["text"][:80]
        assert not (row["base_failed"] and row["kept"])


def test_hosts_with_many_failures_are_rejected_whole(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, good, "fine") for i in range(200)] + [(i, "spam", "bad") for i in range(200, 290)]
    rows += [(290, good, "bad"), (291, good, "new"), (292, "spam", "new"), (293, good, None)]
    kept = host_rules.kept_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == {*range(200), 291, 293}
    assert kept.columns == ["doc_id", "text", "source"]


def test_shards_hold_every_record_in_a_gapless_order(odd_docs, tmp_path):
    written = sharding.write_shards(odd_docs, str(tmp_path / "a"), 3, seed=1, bucket_bytes=4000)
    rows = written.collect()
    assert Counter(tuple(r["row"]) for r in rows) == Counter(map(tuple, odd_docs.collect()))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    again = sharding.write_shards(odd_docs, str(tmp_path / "b"), 3, seed=1, bucket_bytes=4000)
    key = lambda r: (r["shard"], r["slot"], str(r["row"]))
    assert sorted(map(key, rows)) == sorted(map(key, again.collect()))


def test_shard_order_does_not_depend_on_shuffle_partitions(odd_docs, tmp_path):
    spark = odd_docs.sparkSession
    before, orders = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (3, 8):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            written = sharding.write_shards(odd_docs, str(tmp_path / str(partitions)), 3, seed=1, bucket_bytes=4000)
            orders.append(sorted((r["shard"], r["slot"], str(r["row"])) for r in written.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert orders[0] == orders[1]


def test_listed_shards_tell_each_record(odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_documents(odd_docs.sparkSession, str(tmp_path)).collect()
    texts = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    expected = Counter(
        (i, len((t or "").encode()) + 16, None if t is None else crc32(t.encode())) for i, t in texts
    )
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == expected
    assert all(r["law"] == "key" and 0 <= r["shard"] < 40 and r["grown_shard"] in (r["shard"], 40) for r in found)
    assert len({(r["doc_id"], r["shard"], r["grown_shard"]) for r in found}) == len({i for i, _ in texts})


def test_one_more_shard_only_takes_records(spark):
    from pyspark.sql import functions as F

    ids = spark.range(20_000)
    rows = ids.select(
        sharding.shard_of(F.col("id"), 10, 3).alias("old"), sharding.shard_of(F.col("id"), 11, 3).alias("new")
    ).collect()
    assert all(r["new"] in (r["old"], 10) for r in rows)
    assert all(1700 < n < 2300 for n in Counter(r["old"] for r in rows).values())


def _shared_out(sizes, weights):
    """Targets by resharing the excess again and again."""
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_meets_the_targets(spark):
    sources = {None: 40, "a": 4000, "b": 9, "c": 300, "d": 30}
    rows, n = [], 0
    for source, count in sources.items():
        for _ in range(count):
            rows.append((n, "w " * (n % 7 + 1), source))
            n += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(_words(text))
    order = ["a", "b", "c", "d", None]
    targets = _shared_out(sizes, {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)})
    plan = {r["source"]: r for r in curriculum.plan_mix(curriculum._sized(docs)).collect()}
    assert {s: r["target"] for s, r in plan.items()} == pytest.approx(targets)
    taken = Counter()
    for r in curriculum.mix_documents(docs).collect():
        taken[r["source"]] += len(_words(r["text"]))
    assert all(abs(taken[s] - targets[s]) <= 7 for s in sources), (taken, targets)


def test_shares_of_written_documents(spark, odd_docs, tmp_path):
    """Sizes, targets and takings of all rows against plain Python; positions against the words counted."""
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = curriculum.document_shares(spark, str(tmp_path)).collect()
    docs = odd_docs.collect()
    sizes = Counter((r["doc_id"], len(_words(r["text"]))) for r in docs)
    assert Counter((r["doc_id"], r["size"]) for r in found) == sizes
    total = Counter()
    for r in docs:
        total[r["source"]] += len(_words(r["text"]))
    sources = sorted(total, key=lambda x: (x is None, x or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(sources)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        dealt = sum(min(3 * total[s], level * weights[s]) for s in sources)
        low, high = (level, high) if dealt < sum(total.values()) else (low, level)
    targets = sorted((total[s], min(3 * total[s], level * weights[s])) for s in sources)
    assert sorted({(r["source_size"], r["target"]) for r in found}) == [(n, pytest.approx(t)) for n, t in targets]
    assert all(r["taken"] in [k * r["size"] for k in range(4)] for r in found)
    assert all((r["position"] is not None and 0 <= r["position"] <= 1) or r["taken"] == 0 for r in found)


def test_training_position_inverts_the_integral(spark):
    from pyspark.sql import functions as F

    schedule = [0.0, 3.0, 1.0, 1.0]
    def integral(t):
        steps = 3000
        at = lambda x: schedule[min(int(x * 3), 2)] + (x * 3 - min(int(x * 3), 2)) * (
            schedule[min(int(x * 3), 2) + 1] - schedule[min(int(x * 3), 2)]
        )
        return sum(at((k + 0.5) * t / steps) * t / steps for k in range(steps))

    shares = spark.createDataFrame([(x / 10,) for x in range(11)], "share double")
    weights = F.array(*map(F.lit, schedule))
    table = shares.withColumn("s", weights).withColumn("d", curriculum._demand(F.col("s")))
    for r in table.withColumn("t", curriculum.training_position(F.col("s"), F.col("d"), F.col("share"))).collect():
        assert integral(r["t"]) == pytest.approx(r["share"] * integral(1.0), abs=1e-3)


def test_odd_rows_are_mixed_at_most_three_times(odd_docs):
    mixed = curriculum.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    before, after = (Counter(map(tuple, x.collect())) for x in (odd_docs, mixed))
    assert all(after[row] <= 3 * before[row] for row in after)


def test_urls_are_split_and_the_longest_rule_wins(spark):
    urls = {
        "http://A.Example.COM/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://x.www.example.com/en/": ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "ftp://com/a://b#c": ("com", "/a://b", "com/", "allow"),
        "http://telecom/x": ("telecom", "/x", None, None),
        "http://a.com": ("a.com", "", None, None),
        "http://n.net/fr/1": ("n.net", "/fr/1", "net/fr/", "block"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["row"]["url"]: r for r in url_filter.judge_urls(pages).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        r = found[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_models_recognise_held_out_urls(spark):
    """Hosts here are made up: 'bet' hosts are blocked below com, 'news' hosts allowed."""
    rules = [(f"{kind}{i}.com/", verdict) for i in range(6) for kind, verdict in (("bet", "block"), ("news", "allow"))]
    rows = [(i, f"http://{kind}{h}.{end}/p/{i}") for i in range(50) for h in range(6) for kind in ("bet", "news") for end in ("com", "org")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    free = [r for r in judged.collect() if r["rule"] is None]
    right = sum((r["verdict"] == "allow") == ("news" in r["host"]) for r in free)
    assert len(free) == 600 and right > 0.95 * len(free)


def test_empty_tables_give_empty_results(spark, no_docs, tmp_path):
    assert host_rules.kept_documents(no_docs).count() == 0
    assert sharding.write_shards(no_docs, str(tmp_path / "s"), 4).count() == 0
    assert curriculum.mix_documents(no_docs).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
