"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, chat turns, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe, conversations, exact_dedup, languages, line_dedup, near_dedup, packing, personal_data, toxicity, vectors,
)
from tidemark.llm.tables import HASHES, hash_chosen, held_out
from tidemark.llm.templates import TemplateError, compile_template

DOCS = "doc_id long, text string, score string, id int"


def docs(spark, texts):
    """A small table with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "own", 7) for i, text in enumerate(texts)], DOCS)


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 7))) for _ in range(words)]


ODD = [None, "", "   \n", "One. two", "One. two", "x" * 50_000, "É ß \U0001f642 \x1c \x85\n\n"]


def test_templates_fold_and_stay_in_the_sandbox():
    render = compile_template("{% if 'a' == 'b' %}no{% else %}{{ 'A' + 1 | low }}{% endif %}-{{ messages.x }}",
                              {"low": str.lower})
    assert "".join(text for text, _ in render([])) == "A1-"
    for bad in ("{% for m in messages %}", "{{ 'a' | unknown }}", "{{ open('f') }}", "{% end %}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_conversations_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "\\<|end|>\\\\", None, "<|turn|>assistant<|says|>", "<<SYS>><s>"]
    rows = [(c, t, role, texts[(c + t) % 5]) for c in range(4) for t, role in enumerate(["user", "assistant", None])]
    table = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.formatting_digests(conversations.formatted_turns(table)).collect()}
    for conv in range(4):
        own = sorted([(t, r or "", x or "") for c, t, r, x in [*rows, rows[0]] if c == conv])
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (
            len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversations.formatting_digests(conversations.formatted_turns(table.limit(0))).count() == 0


def without_repeated_passages(texts: list[str | None], least: int) -> list[str]:
    """A plain model: every run of ``least`` words is compared, and the first place wins."""
    seen, out = {}, []
    for row, text in enumerate(texts):
        words, cut = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - least + 1):
            first = seen.setdefault(tuple(words[k : k + least]), (row, k))
            if first != (row, k):
                cut |= set(range(max(k, first[1] + least) if first[0] == row else k, k + least))
        out.append(" ".join(word for k, word in enumerate(words) if k not in cut))
    return out


def test_passages_are_cut_like_in_a_plain_model(spark):
    sentences = [" ".join(prose(i, 6)).capitalize() + "." for i in range(30)]
    draw = random.Random(2)
    texts = [*ODD, *[draw.choice([" ", "\n"]).join(
        itertools.chain.from_iterable(sentences[s : s + 8] for s in draw.choices(range(24), k=3))) for _ in range(40)]]
    # passages that start and end anywhere, without sentences, and words that go round
    long = prose(50, 400)
    texts += [" ".join([*prose(60 + i, 9), *long[s : s + draw.randint(15, 60)], *prose(90 + i, 9)])
              for i, s in enumerate(draw.choices(range(340), k=30))]
    texts += [" ".join(["x", "y", "z"] * n) for n in (7, 8, 30)]
    got = line_dedup.without_repeats(docs(spark, texts), min_words=20).orderBy("doc_id").collect()
    assert [" ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got] == without_repeated_passages(texts, 20)
    assert got[0].text is None and got[1].score == "own" and max(r.n_cuts for r in got) > 0
    assert line_dedup.without_repeats(docs(spark, texts).limit(0)).count() == 0


def test_an_exact_copy_is_emptied_to_its_last_sentence(spark):
    text = " ".join(" ".join(prose(i, words)) + "." for i, words in enumerate([20, 20, 10]))
    table = docs(spark, [text, "Other words.", text])
    got = line_dedup.without_repeats(table).orderBy("doc_id").collect()
    assert [(r.text, r.n_cuts) for r in got] == [(text, 0), ("Other words.", 0), ("", 1)]
    assert line_dedup.without_repeats(table, drop_emptied=True).count() == 2


def test_near_duplicates_match_all_pairs(spark):
    base, draw = prose(1, 120), random.Random(4)
    texts = [*ODD, " ".join(base).upper()]
    for _ in range(60):
        copy = list(base)
        for place in draw.sample(range(120), draw.randint(0, 6)):
            copy[place] = draw.choice("xyz") * 5
        texts.append(" ".join(copy))
    texts += [" ".join(prose(100 + i, 40)) for i in range(20)]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(docs(spark, texts), size=4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id, r.kept) for r in got] == [
        (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))]
    assert near_dedup.near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_exact_duplicates_compare_full_bytes(spark, workdir):
    texts = [*ODD, "ONE. TWO", "É", "é", *["hot"] * 50]
    docs(spark, texts).write.parquet(f"{workdir}/docs")
    stored = spark.read.parquet(f"{workdir}/docs")
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    want = [(max(i for i, t in enumerate(lowered) if t == text), lowered.count(text),
             hashlib.sha256(text.encode()).hexdigest()) for text in lowered]
    # a digest of one of three values makes different texts hits of each other
    for digest in (exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256((F.length(text) % 3).cast("string")), 1, 8)):
        got = exact_dedup.duplicate_groups(stored, digest=digest).orderBy("doc_id").collect()
        assert [(r.keep_id, r.group_size, r.text_sha256) for r in got] == want


def test_byte_bpe_equals_tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("t", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", " ", "  ", "\n", "'s", "é", "中", "\U0001f642", "12", "½", "\x1c", "\x85", "!", "The", "x" * 300]
    draw = random.Random(6)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(2000)] + [t or "" for t in ODD]
    own = byte_bpe.BytePairEncoding(ranks)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_packing_is_gapless_and_tight(spark):
    texts = [*ODD, *[" ".join(prose(i, 5 + 7 * (i % 40))) for i in range(300)]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs(spark, texts), path, capacity=512).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    groups = rows.groupby("sequence_id")["length"]
    assert (groups.cumsum() - rows["length"] == rows["offset"]).all() and groups.sum().max() <= 512
    assert groups.ngroups <= 1.02 * rows["length"].sum() / 512 + 1
    rows = rows.sort_values(["doc_id", "piece"])
    by_doc = rows.groupby("doc_id")
    assert (by_doc["length"].cumsum() - rows["length"] == rows["start"]).all()
    assert by_doc.ngroups == len(texts) and (by_doc["length"].sum()[by_doc["piece"].max() > 0] > 512).all()
    assert packing.pack_documents(docs(spark, texts).limit(0), path).count() == 0


def test_packed_ids_equal_those_of_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = [*ODD, "a <|endoftext|> b<|endoftext|>", "<|endoftext|",
             f"a <|endoftext|>{' ' * 1_200_000}b  ", *[" ".join(prose(i, 30)) for i in range(20)]]
    got = packing.token_pieces(docs(spark, texts), path, capacity=1 << 21).orderBy("doc_id").collect()
    ids = [[*library.encode(text or "", add_special_tokens=False).ids, 0] for text in texts]
    assert [(r.length, r.ids_crc32) for r in got] == [(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in ids]


def test_personal_data_keeps_strict_spans_and_adds_others(spark, sf001):
    # these tables hold credentials in one writing only, so the field can learn just that one
    root = sf001.rsplit("/", 1)[0] + "/sf0.1"
    model = personal_data.train(spark.read.parquet(f"{root}/documents.parquet"))
    text = "a.b@c.example.com, 10.0.0.1 or +1 (555) 555-0100; 4111 1111 1111 1111 but 300.1.1.1 and 12 of 2021"
    base, every = personal_data.all_spans(text, model)
    assert set(base) <= set(every)
    found = personal_data.all_spans('x token = "0641917ea4e9feb9cda83477b57ac2654884f485" ok', model)[1]
    assert found == [("secret", 2, 51)]
    # credentials of letters alone, far from any digit
    for secret in ('password = "correcthorsebattery"', "api_key=QwertyuiopAsdfgh", "token: abcdefghijklmnop"):
        start, end = 16, 16 + len(secret.rstrip('"'))
        assert personal_data.all_spans(f"we then set the {secret} in the file", model)[1] == [("secret", start, end)]
    assert personal_data.all_spans("she kept the secret of the old house and its password to herself", model)[1] == []
    assert personal_data.masked("x a@b.c y", [("email", 2, 7)]) == "x [EMAIL] y"
    rows = personal_data.personal_data(docs(spark, ODD), model).collect()
    assert [r.spans for r in rows] == [""] * len(ODD)


def test_personal_data_in_long_runs_of_digits():
    assert personal_data.strict_spans("0" * 5000 + "1.1.1.1 and 0.000.0.0") == [("ip", 0, 5007), ("ip", 5012, 5021)]
    field = personal_data.SegmentField(np.zeros((personal_data.FEATURES, len(personal_data.KINDS))),
                                       np.zeros((len(personal_data.KINDS),) * 2))
    field.weights[:, 1:] = -0.3
    tracemalloc.start()
    assert personal_data.all_spans("12345 " * 20_000, field) == ([], [])
    assert tracemalloc.get_traced_memory()[1] < 200 * 120_000 / 5
    tracemalloc.stop()


def test_samples_keep_their_size_on_huge_tables(spark):
    ids = spark.range(3_000_000)
    for count, wanted in ((10**11, 5 * 10**10), (10**17, 10**15), (3_000_000, 30_000)):
        found = ids.where(hash_chosen(F.col("id"), "x", wanted, count)).count()
        assert abs(found - 3_000_000 * wanted / count) < 3000
    assert ids.where(hash_chosen(F.col("id"), "x", 10, 10)).count() == 3_000_000
    # a share of less than a millionth still finds the row with the least hash
    least = ids.agg(F.min(F.xxhash64("id", F.lit("x")).bitwiseAND(F.lit(HASHES - 1)))).first()[0]
    wanted = least * 10**11 // HASHES + 1
    assert wanted < 10**5 and ids.where(hash_chosen(F.col("id"), "x", wanted, 10**11)).count() == 1


def test_language_and_toxicity_on_held_out_documents(spark, sf001):
    root = sf001.rsplit("/", 1)[0] + "/sf0.1"
    table, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    learn = ~held_out(F.col("doc_id"))
    model = languages.train(table.where(learn), per_language=200)
    found = languages.predicted_languages(table, model).join(table.select("doc_id", "lang"), "doc_id").where(~learn)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = languages.predicted_languages(docs(spark, [None, "", "12 !", "中"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]

    model = toxicity.train(table, labels.where(learn))
    scores = toxicity.toxicity_scores(table, model).join(labels, "doc_id").where(~learn)
    caught = {r[0]: r[1] for r in scores.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int"))).collect()}
    assert caught[1] > 0.75 and caught[0] < 0.01
    assert toxicity.without_toxic(docs(spark, ODD), model).columns == ["doc_id", "text", "score", "id"]


def test_nearest_neighbours_reach_brute_force(spark):
    values = np.random.default_rng(8).normal(size=(1500, 24))
    values[100:400] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24), (2300, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vectors.nearest_neighbours(table, "vec_id % 50 = 0").collect()
    hits = 0
    for query in range(0, 1500, 50):
        away = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort((np.arange(1500), away))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11)) and np.allclose([r[2] for r in own], away[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 300 and len(got) == 300
    assert vectors.nearest_neighbours(table.limit(3), "vec_id = 0").count() == 2
    assert vectors.nearest_neighbours(table.limit(0), "vec_id = 0").count() == 0
