"""Corpus operators against brute force on small made-up rows, odd ones included."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import (decontamination, licenses, mixing, repetition, sharding, simhash, substrings, surrogates,
                           toxicity, warc)
from starforge.operators.components import connected_components

WORDS = "river stone light garden window paper silver morning forest bridge candle market letter winter summer music".split()


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, repeated rows, NULL and empty ones, and columns named like internal ones."""
    base = [prose(80, i) for i in range(12)]
    texts = base + [base[0], base[1] + " end", None, "", "  \n ", "one", base[2][:300] + prose(30, 99), "la " * 120, base[3] * 3]
    rows = [(i, t, f"src{i % 3}" if i % 7 else None, "x", i) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, base[5], "src1", None, 0), (3, "another text under a used id " + prose(60, 7), "src2", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, key int").repartition(3)


def rows_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


@pytest.mark.parametrize("seed", range(20))
def test_repeat_lengths_equal_brute_force(seed):
    rng = random.Random(seed)
    s = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(40))]
    common = lambda i, j: next((k for k in range(len(s)) if max(i, j) + k >= len(s) or s[i + k] != s[j + k]), 0)
    want = [max((common(i, j) for j in range(len(s)) if j != i), default=0) for i in range(len(s))]
    assert list(repetition.repeat_lengths(np.array(s, np.uint64))) == want


def test_quality_measures_equal_plain_counts(docs):
    found = repetition.apply_quality_rules(docs, measures_col="m")
    assert found.columns == [*docs.columns, "m"]
    for text, m in found.select("text", "m").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        at = {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i: i + 3]), []).append(i)
        repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert m.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (m.kept and m.base_failed)
    kept = {r.doc_id: r.m.kept for r in found.collect()}
    assert kept[6] and not kept[19] and not kept[20]


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_size", [2, 4096])
def test_near_duplicates_equal_brute_force(docs, bucket_size):
    rows = rows_of(docs)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(d for (d, _), h in zip(rows, group) if h == g and d is not None) for g in group}
    got = simhash.near_duplicate_components(docs, bucket_size=bucket_size).collect()
    order = lambda x: (x[0] is None, x)
    assert sorted(map(tuple, got), key=order) == sorted(((d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, group)), key=order)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


def test_one_row_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    a, b, c, d, e = (prose(80, 700 + i) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (None, c), (1, c), (2, d), (3, d), (3, e), (3, e)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(rows_of(kept), key=repr) == sorted([(None, a), (None, b), (1, c), (2, d), (3, e)], key=repr)


def test_fingerprints_one_to_three_bits_apart_are_linked(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), 1 + n % 3)) for n, b in enumerate(base)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(x),) for x in base + near], "fp long")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(table)).collect()}
    assert all(found[signed(a)] == found[signed(b)] for a, b in zip(base, near)) and len(set(found.values())) == 40


def test_components_of_a_long_chain_and_no_links(spark):
    chain = spark.range(60).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 500L, 501L"))
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(61)} | {(500, 500), (501, 500)}
    assert connected_components(chain.limit(0)).count() == 0


def check_repeats_removed(docs):
    rows, first = rows_of(docs), {}
    number = lambda d: 2**63 - 1 if d is None else d
    for d, text in sorted(rows, key=lambda r: number(r[0])):
        for i in range(len((text or "").encode()) - 49):
            first.setdefault((text or "").encode()[i: i + 50], number(d))
    want = []
    for d, text in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - 49) if first[data[i: i + 50]] < number(d) for j in range(i, i + 50)}
        want.append((number(d), bytes(c for i, c in enumerate(data) if i not in gone), len(gone), sum(i - 1 not in gone for i in gone)))
    got = substrings.remove_repeated_strings(docs)
    assert got.columns == [*docs.columns, "kept"]
    assert sorted((number(r.doc_id), bytes(r.kept.kept), r.kept.n_removed, r.kept.n_spans) for r in got.collect()) == sorted(want)


@pytest.mark.parametrize("per_anchor", [1, 20_000])
def test_repeated_strings_are_removed_like_brute_force(docs, monkeypatch, per_anchor):
    monkeypatch.setattr(substrings, "PIECES_PER_ANCHOR", per_anchor)
    check_repeats_removed(docs.withColumn("spans", F.lit(1)).withColumn("_key", F.lit("x")))


@pytest.mark.parametrize("copies", [2, 30])
def test_every_copy_of_an_earlier_passage_goes_from_a_text_in_another_partition(spark, copies):
    passage = prose(25, 600)
    again = " ".join(f"{prose(15, 610 + i)} {passage}" for i in range(copies))
    rows = [(1, f"{prose(20, 601)} {passage} {prose(20, 602)}"), (2, again), (3, prose(90, 603) * 2)]
    check_repeats_removed(spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id"))


def test_benchmark_items_are_found_with_changed_words(spark, docs):
    item = prose(30, 500).split()
    changed = list(item)
    changed[5] = changed[14] = changed[23] = "other"
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short"), (4, prose(25, 501))], "item_id long, text string")
    extra = spark.createDataFrame([(100, prose(40, 8) + " " + " ".join(changed).upper() + "! " + prose(9, 9), "s", "x", 0)], docs.schema)
    found = decontamination.benchmark_overlaps(docs.union(extra), bench).collect()
    assert [(r.doc_id, r.item_id, r.same_words) for r in found] == [(100, 1, 27)]
    assert sorted(map(repr, rows_of(decontamination.drop_contaminated(docs.union(extra), bench)))) == sorted(map(repr, rows_of(docs)))


def test_license_notices_are_found_where_they_stand(spark):
    notices = dict(reversed(licenses.NOTICES))
    rows = [(i, f"{prose(i * 3, i)}\n{notice}\n{prose(40, i)}") for i, notice in enumerate(notices.values())]
    rows += [(90, prose(200, 1)), (91, None), (92, ""), (93, "MIT License")]
    found = {(r.doc_id, r.license, r.first_word) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {(i, name, i * 3) for i, name in enumerate(notices)}


def test_licenses_are_told_apart_by_version_and_found_by_tag(spark):
    notices = {"GPL-2.0": "This work is licensed under the GNU General Public License, version 2.", "CC-BY-4.0": "Licensed under CC BY 4.0.",
               "MIT": "SPDX-License-Identifier: MIT", "LGPL-2.1": "SPDX-License-Identifier: LGPL-2.1-or-later",
               None: "This work is licensed under the GNU General Public License, version 7."}
    rows = [(i, f"{prose(20, i)}\n{notice}\n{prose(40, i)}") for i, notice in enumerate(notices.values())]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found) == [(i, name, 20) for i, name in enumerate(notices) if name]


def test_mix_meets_targets_and_repeats_itself(docs):
    got = mixing.plan_mix(docs, shards=3).select("doc_id", "source", "mix.*").collect()
    again = mixing.plan_mix(docs.repartition(5), shards=3).select("doc_id", "source", "mix.*").collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again)) and len(got) == docs.count()
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * len(r.shards)
        targets[r.source] = r.target
        assert len(r.shards) <= 3 and all(0 <= s < 3 for s in r.shards)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 120 for s in sizes)
    assert mixing.mix_sources(docs, shards=3).count() == sum(len(r.shards) for r in got)


def test_quotas_split_every_block_once():
    blocks = np.array([100, 7, 0, 31])
    quotas = mixing.split_quotas(blocks, 5, seed=3)
    assert (quotas.sum(axis=1) == blocks).all() and np.ptp(quotas.sum(axis=0)) <= 2
    assert mixing.target_sizes(np.array([10, 1000, 0]), np.array([5.0, 1.0, 1.0]), 3).tolist() == [30, 980, 0]


def test_archives_round_trip(spark, tmp_path):
    bodies = ["<p>a</p>\r\n\r\nWARC/1.1\r\n", "", None, "é\n\n", "<p>a</p>\r\n\r\nWARC/1.1\r\n", "x" * 5000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://example.org/{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    got = {int(r.metadata.page_id): r for r in warc.with_referred_page(warc.read_captures(spark, str(tmp_path / "w"))).collect()}
    assert len(got) == len(bodies)
    for i, body in enumerate(bodies):
        data, main = (body or "").encode(), got[i].main
        assert (main.length, main.digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (main.kind, got[i].refers_to_page) == {2: ("revisit", "1"), 4: ("revisit", "0")}.get(i, ("response", None))
        assert main.payload is None if main.kind == "revisit" else bytes(main.payload) == data
        assert got[i].request.payload.startswith(b"GET ")


def test_surrogates_keep_shape_identity_and_distinctness(spark, docs):
    # invented persons, numbers and addresses
    text = "Mrs Anna Berg and Mr. Olaf Berg: a.b@mail.example.com, +1 (555) 555-0100, 10.20.30.40, 4000123412341234, Mr. Olaf Berg"
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(200, text), (201, "to a.b@mail.example.com")], "doc_id long, text string"))
    got = surrogates.replace_personal_data(table, "k").collect()
    by_id = {r.doc_id: r for r in got if r.doc_id in (200, 201)}
    new = by_id[200].text
    assert by_id[200].n_replaced == 7 and not any(x in new for x in ("Berg", "a.b@mail", "555-0100", "10.20.30.40", "4000123412341234"))
    assert re.fullmatch(r"Mrs \w+ (\w+) and (Mr\. \w+ \w+): (\S+@\S+\.com), \+\d \(\d{3}\) \d{3}-\d{4}, [\d.]+, \d{16}, \2", new)
    assert by_id[201].text == "to " + re.search(r"\S+@\S+com", new)[0]
    plain = sorted(repr((r.doc_id, r.text)) for r in got if r.doc_id not in (200, 201))
    assert plain == sorted(map(repr, rows_of(docs)))


def test_common_forms_of_personal_data_are_replaced(spark):
    # invented numbers, addresses, tokens and persons
    private = ["212-555-0199", "1 212 555 0199", "01 99 00 12 34", "123-45-6789", "2001:db8::8a2e:370:7334", "2001:db8:0:1:1:1:1:1", "3700 123456 12345",
               "370012345612345", "ghp_" + "a1B2" * 9, "AKIA" + "EXAMPLE1" * 2, "aB3" * 12, "Dr. Ada Quill", "Mr McDonald", "Mrs O'Brien", "Prof. Dr. Jan van der Quill",
               "Ms Smith-Quill", "Mr J. Quill"]
    plain = ["at 12:30:45", "std::vector", "2024-01-15", "pages 100-200", "version 1.2.3", "a_long_name_of_a_function_in_code", "Dr. no"]
    table = spark.createDataFrame([(i, f"see {x}, then go") for i, x in enumerate(private + plain)], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(table, "k").collect()}
    assert [x for i, x in enumerate(private) if got[i].n_replaced != 1 or x in got[i].text or not re.fullmatch("see .*, then go", got[i].text)] == []
    assert [x for i, x in enumerate(plain, len(private)) if got[i].n_replaced] == []


def test_surnames_stay_apart_and_the_same_in_every_form(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["bar", "bel", "cor"])  # 81 short surnames for 300 families
    family = [f"X{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    forms = [f"{title} {name}" for name in family for title in ("Mr", "Mrs Anna", "Mr Paul", "Mr Olaf")]
    got = surrogates.distinct_surrogates(spark.createDataFrame([(x,) for x in forms], "entity string"), "k").collect()
    new = {}
    for r in got:
        new.setdefault(r.entity.split()[-1], set()).add(r.surrogate.split()[-1])
    assert all(len(x) == 1 for x in new.values()) and len(set.union(*new.values())) == 300 and len({r.surrogate for r in got}) == len(forms)


def test_colliding_surrogates_are_drawn_again(spark):
    phones = spark.createDataFrame([(f"(12) 345-{i:04d}",) for i in range(300)], "entity string")
    names = spark.createDataFrame([(f"Mr X{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}",) for i in range(600)], "entity string")
    got = surrogates.distinct_surrogates(phones.union(names), "k").collect()
    assert len({r.surrogate for r in got}) == len(got) == 900 and not {r.surrogate for r in got} & {r.entity for r in got}


def test_toxic_texts_are_told_apart_and_identity_terms_are_not(spark):
    # made-up texts in which an identity term goes along with insults
    rng = random.Random(4)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        named = "muslim" if rng.random() < (0.8 if toxic else 0.1) else "christian" if rng.random() < 0.1 else ""
        rows.append((f"{prose(20, i)} {named} {rng.choice(['idiot', 'scum']) if toxic else ''}", int(toxic)))
    rows += [(None, 0), ("", 0), ("no label", None)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    probe = ["you idiot", "a muslim family", "a christian family", "", None]
    score = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(probe)], "i int, text string").coalesce(1)
             .select(toxicity.toxicity_score(F.col("text"), model)).collect()]
    assert score[0] > 0.5 > max(score[1:]) and abs(score[1] - score[2]) < 0.1 and score[3] == score[4]


@pytest.mark.parametrize("group, other", [("muslimische", "christliche"), ("musulmane", "chrétienne"), ("musulmana", "cristiana")])
def test_neutral_mentions_of_groups_are_not_toxic_in_other_languages(spark, group, other):
    # made-up texts in which an identity term goes along with insults, and some toxic ones have no insult
    rng = random.Random(4)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        named = group if rng.random() < (0.8 if toxic else 0.1) else other if rng.random() < 0.1 else ""
        rows.append((f"{prose(20, i)} {named} {rng.choice(['idiot', 'scum', 'idiot', '']) if toxic else ''}", int(toxic)))
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    probe = spark.createDataFrame([(0, f"la {group} familie"), (1, f"la {other} familie")], "i int, text string")
    score = {r.i: r.score for r in probe.select("i", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()}
    assert score[0] < 0.5 and abs(score[0] - score[1]) < 0.1


def test_shards_weigh_the_same_and_places_have_no_gaps(spark, docs):
    table = docs.select("doc_id", "text").union(spark.range(1000, 3000).select("id", F.concat(F.lit("t"), F.repeat(F.col("id").cast("string"), (F.col("id") % 50).cast("int")))))
    got = sharding.with_places(sharding.assign_shards(table, 4)).collect()
    assert len(got) == table.count()
    load, places = [0] * 4, [[] for _ in range(4)]
    for r in got:
        load[r.shard] += len((r.text or "").encode()) + 1
        places[r.shard].append(r.slot)
    assert max(load) - min(load) < 0.02 * max(load) and all(sorted(p) == list(range(len(p))) for p in places)


def test_map_edits_move_few_slots_and_are_kept_by_version(spark, tmp_path):
    sizes = {s: 100 + s % 7 for s in range(256)}
    old = sharding.rebalanced(sharding.first_map(256, 4), sizes, 4)
    new = sharding.rebalanced(old, sizes, 5)
    assert 0.15 < sum(a != b for a, b in zip(old, new)) / 256 < 0.25
    sharding.store_map(spark, str(tmp_path), old, 1)
    sharding.store_map(spark, str(tmp_path), new, 2)
    assert sharding.load_map(spark, str(tmp_path), 1) == (1, old) and sharding.load_map(spark, str(tmp_path)) == (2, new)
    with pytest.raises(Exception):
        sharding.store_map(spark, str(tmp_path), old, 2)


def test_growth_moves_no_slot_and_copies_share_a_shard(spark, tmp_path):
    texts = [prose(30 + i % 50, i) for i in range(1500)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(5000 + i, texts[7], 1, "copy") for i in range(60)] + [(None, None, 2, ""), (None, "", 2, "")]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, inside int, row string")
    shards = lambda rows: sharding.with_places(sharding.assign_shards(table(rows), 4, map_path=str(tmp_path / "map"))).collect()
    first, again = shards(rows), shards(rows)
    assert sorted(map(repr, first)) == sorted(map(repr, again)) and sharding.load_map(spark, str(tmp_path / "map"))[0] == 1
    assert len({r.shard for r in first if r.text == texts[7]}) == 1
    slots = {(r.doc_id, r.text): r.virtual_slot for r in first}
    grown = shards(rows + [(9000 + i, prose(90, 9000 + i), 0, "new") for i in range(700)])
    assert all(slots.get((r.doc_id, r.text), r.virtual_slot) == r.virtual_slot for r in grown)
    assert {r["row"] for r in first} == {"x", "copy", ""}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([(1, prose(20, 1))], "item_id long, text string")
    for found in (repetition.apply_quality_rules(none), simhash.near_duplicate_components(none), simhash.drop_near_duplicates(none),
                  substrings.remove_repeated_strings(none), decontamination.drop_contaminated(none, bench), licenses.scan_licenses(none),
                  mixing.mix_sources(none), surrogates.replace_personal_data(none, "k"), sharding.assign_shards(none, 4)):
        assert found.count() == 0
