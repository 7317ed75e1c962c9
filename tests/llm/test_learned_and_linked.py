"""Language and toxicity on held-out texts, vector links and chat repair against brute force, and the pipeline.

All texts, labels and chat turns here are made up for the tests.
"""

import itertools
import pathlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tidewater.llm import chat
from tidewater.llm.language import BUCKET_BITS, LanguageModel, drop_unreadable, language_of, learn_languages
from tidewater.llm.tables import BATCH_LIMIT, recorded, small_arrow_batches
from tidewater.llm.toxicity import Lexicon, learn_toxicity, toxicity_of
from tidewater.llm.vectors import linked_vectors

WORDS = {"en": "the and that with from there which would their about water house".split(),
         "de": "und nicht eine auch wird über durch zwischen wasser straße haus schön".split(),
         "fr": "les des une dans pour avec être sur eau maison où très".split()}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.randint(8, 60)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(frame.where("doc_id % 4 <> 2"))
    odd = [(900, None, "en"), (901, "", None), (902, "12 - !", "en"), (903, sentence(rng, "de", 300_000), None)]
    judged = language_of(frame, model)
    got = {r.doc_id: r.f for r in frame.where("doc_id % 4 = 2").union(spark.createDataFrame(odd, frame.schema))
           .select("doc_id", judged("text").alias("f")).collect()}
    right = [got[i].lang == lang for i, _, lang in rows if i % 4 == 2]
    assert sum(right) / len(right) > 0.95
    assert [tuple(got[i]) for i in (900, 901, 902)] == [("und", 0.0, False)] * 3 and got[903].lang == "de"
    kept = drop_unreadable(spark.createDataFrame(odd, frame.schema).withColumnRenamed("lang", "score"), frame)
    assert kept.columns == ["doc_id", "text", "score"] and [r.doc_id for r in kept.collect()] == [903]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j, up=row, x=x: min(left + 1, up[j] + 1, up[j - 1] + (x != b[j - 1])), initial=i))
    return row[-1]


def test_guessing_needs_little_memory_beside_the_text():
    model = LanguageModel(list("abcdefgh"), np.ones((1 << BUCKET_BITS, 8), np.float32), np.arange(8.0))
    data = np.full(1 << 20, 97, np.uint8)
    tracemalloc.start()
    try:
        labels, _ = model.guess(data, np.array([0, 400_000, len(data)]))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert labels.tolist() == [7, 7]
    assert most < 60 * len(data)


def test_lexicon_finds_words_within_its_edits():
    rng = random.Random(2)
    terms = ["abba", "cabbage", "bandana", "abcabcabca"]
    allowed = {t: 0 if len(t) < 5 else 1 if len(t) < 9 else 2 for t in terms}
    lexicon = Lexicon(terms, ["xyz"])
    for _ in range(1500):
        letters = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
        word = "".join(letters)
        near = [distance(word, t) for t in terms if distance(word, t) <= allowed[t]]
        assert lexicon[word] == min(near, default=-1), word
    assert lexicon["xyzzy"] == 0 and lexicon["xy"] == -1


def test_toxic_held_out_texts_score_higher(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        words = sentence(rng, "en", 40).split()
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_of(frame, learn_toxicity(frame.where("doc_id % 3 <> 0")))
    tests = frame.where("doc_id % 3 = 0").union(spark.createDataFrame([(900, None, 0), (901, "", 0)], frame.schema))
    got = tests.select("toxic", score("text").alias("s")).collect()
    assert min(r.s for r in got if r.toxic) > 0.5 > max(r.s for r in got if not r.toxic)


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        base = rng.standard_normal(16) if i % 4 == 0 else base
        rows.append((i, (base + rng.standard_normal(16) * 0.11 * (i % 4)).tolist(), i % 40 // 20))
    rows += [(900 + i, rows[0][1], 0) for i in range(30)] + [(950, [2 * x for x in rows[0][1]], 0), (951, rows[0][1], None), (952, None, 0),
             (953, [0.0] * 16, 0), (954, [float("nan")] * 16, 0), (955, [], 0), (956, [1.0], 0), (957, [None] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(frame, 0.98, part=40).collect()}
    sound = [r for r in rows if r[0] < 951]
    units = np.stack([np.float32(r[1]).astype(float) for r in sound])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = (units @ units.T >= 0.98) & (np.array([r[2] for r in sound])[:, None] == np.array([r[2] for r in sound]))
    lowest = np.arange(len(sound))
    for _ in range(50):
        lowest = np.where(near, lowest, len(sound)).min(1)
    assert len(got) == len(rows) and 400 < near.sum() - len(sound) 
    for k, (i, _, _) in enumerate(sound):
        assert got[i] == (near[k].sum() - 1, sound[lowest[k]][0])
    assert all(got[r[0]] == (0, r[0]) for r in rows[len(sound):])


def test_vector_tables_do_not_grow_with_the_pairs(spark):
    vectors = np.random.default_rng(6).standard_normal((3000, 64)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    folders = []
    with recorded(folders):
        linked = linked_vectors(frame, part=100)
    assert linked.where("n_links = 0").count() == 3000
    stored = sum(f.stat().st_size for folder in folders for f in pathlib.Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert stored < 2 * vectors.nbytes


def cheapest(roles):
    best = None
    for chosen in itertools.product(range(4), repeat=len(roles)):
        cost, before = 0.0, chat.START
        for role, new in zip(roles, chosen, strict=True):
            cost += chat.STEP[before, new] + (chat.UNNAMED if role not in chat.ROLES else 0 if chat.ROLES[new] == role else chat.RELABEL)
            before = new
        if before in chat.ENDS and (best is None or cost < best):
            best = cost
    return best


def test_chat_repair_is_cheapest_in_one_part_and_in_many(spark, monkeypatch):
    rng = random.Random(5)
    chats = [[rng.choice([*chat.ROLES, None, "bot"]) for _ in range(rng.randint(1, 6))] for _ in range(25)] + [["user", "assistant"] * 300]
    rows = [(c, t, role, None if t % 5 == 4 else f"{c}.{t}") for c, roles in enumerate(chats) for t, role in enumerate(roles)]
    got = {}
    for part in (256, 2):
        monkeypatch.setattr(chat, "PART", part)
        out = chat.format_chats(spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")).collect()
        assert len(out) == len(rows)
        for r in sorted(out, key=lambda r: (r.conv_id, r.turn)):
            got.setdefault((part, r.conv_id), []).append(r)
    for c, roles in enumerate(chats):
        for part in (256, 2):
            own = got[part, c]
            cost, before = 0.0, chat.START
            for r in own:
                new = chat.ROLES.index(r.new_role)
                cost += chat.STEP[before, new] + (chat.UNNAMED if r.role not in chat.ROLES else 0 if r.role == r.new_role else chat.RELABEL)
                before = new
            assert len(roles) > 6 or cost == cheapest(roles)
            text = "".join(r.rendered for r in own)
            heads = [line[2:-2] for line in text.split("\n") if line.startswith("<|") and line != "<|end|>"]
            assert text.count("<|end|>") == len(heads) and before in chat.ENDS
            assert all(chat.ROLES.index(b) in chat.FOLLOWS[chat.ROLES.index(a)] for a, b in itertools.pairwise(heads))


def test_chats_under_one_id_are_handled_in_short_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 8)
    rows = [(c, t, role, f"{i}.{t}") for c in (None, 0) for i in range(60) for t, role in ((None, "system"), (0, "user"), (1, "assistant"))]
    frame = spark.createDataFrame(rows + rows[:30] + [(5, 0, "user", "x"), (5, 1, "assistant", "y")], "conv_id long, turn long, role string, text string")
    sizes = [r["count"] for r in chat._parted(frame).groupBy("conv_id", "part", "piece").count().collect()]
    assert max(sizes) <= 8 and sum(sizes) == len(rows) + 2
    short = chat.format_chats(frame).collect()
    monkeypatch.setattr(chat, "PART", 1000)
    whole = chat.format_chats(frame).collect()
    cost = lambda out: sum(chat.MERGE * (r.action == "merged") + chat.RELABEL * (r.role != r.new_role) + chat.INSERT * r.n_inserted for r in out)
    assert len(short) == len(whole) == len(rows) + 2 and cost(short) == cost(whole)


def test_pipeline_keeps_clean_documents(spark, tables):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, tables)
    rows = out.select("doc_id", "n_tokens", "intact").collect()
    docs = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert len({r.doc_id for r in rows}) == len(rows) and 0.6 * docs < len(rows) < docs and all(r.intact and r.n_tokens for r in rows)


def test_stages_send_long_texts_to_python_in_small_batches(spark):
    import corpus_pipeline

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    before = spark.conf.get(BATCH_LIMIT)
    try:
        measured = corpus_pipeline.stage(lambda spark, docs, tables: docs.mapInArrow(sizes, "bytes long"))
        docs = spark.range(0, 9000, 1, 1).selectExpr("repeat('word ', 400) as text")
        found = [r.bytes for r in measured(spark, docs, "").collect()]
    finally:
        spark.conf.set(BATCH_LIMIT, before)
    assert sum(found) >= 9000 * 2000 and max(found) < 5 << 20


def test_small_batches_end_with_their_block(spark):
    # A pipeline stage leaves its own small limit in the session, so start from a known one.
    session_limit = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, "32m")
    try:
        with small_arrow_batches(spark):
            assert spark.conf.get(BATCH_LIMIT) == "4m"
        assert spark.conf.get(BATCH_LIMIT) == "32m"
    finally:
        spark.conf.set(BATCH_LIMIT, session_limit)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None, 0), (2, None, "en", 0), (3, "--", "en", 0)], "doc_id long, text string, lang string, toxic int")
    for own in (docs, docs.where("false")):
        judged = language_of(own, learn_languages(own))
        found = own.select("doc_id", judged("text").alias("f")).select("doc_id", "f.*").collect()
        assert [tuple(r) for r in found] == [(1, "und", 0.0, True), (2, "und", 0.0, False), (3, "und", 0.0, False)][:len(found)]
        score = toxicity_of(own, learn_toxicity(own))
        assert all(r[0] < 0.5 for r in own.select(score("text")).collect())
