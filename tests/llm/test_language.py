import random

from faultline.llm.language import keep_known_languages, language_report, learn_languages

WORDS = {"en": "the house and water with people under light they would".split(), "de": "das haus und wasser mit leuten unter licht sie würden".split(),
         "fr": "la maison et eau avec des gens sous lumière ils".split()}


def test_held_out_documents_get_their_language(spark):
    rnd = random.Random(2)
    docs = [(i, " ".join(rnd.choice(WORDS[lang]) for _ in range(40)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    odd = [(1000, None, "en"), (1001, "", None), (1002, "123 !?", "de"), (None, "the house and the water", None)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_report(frame).collect()}
    held = [(got[i], lang) for i, _, lang in docs if got[i]["held_out"]]
    assert len(held) > 20 and sum(r["lang_pred"] == lang for r, lang in held) >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    kept = {r["doc_id"] for r in keep_known_languages(frame).collect()}
    assert len(kept & set(range(180))) >= 170 and not kept & {1000, 1001, 1002}
    assert language_report(frame.limit(0)).count() == 0


def test_one_wrong_label_does_not_let_unknown_languages_in(spark):
    # The labels are made up for the test; one of them is wrong on purpose.
    rnd = random.Random(7)
    docs = [(i, " ".join(rnd.choice(WORDS[lang]) for _ in range(40)), lang) for i, lang in enumerate(list(WORDS) * 60)]
    russian = [(1000 + i, " ".join(rnd.choice("дом и вода с людьми под светом они были".split()) for _ in range(40)), None) for i in range(20)]
    wrong = spark.createDataFrame([("достопримечательность" * n, ) for n in range(2, 60)], "text string")
    held_back = wrong.where("pmod(shiftright(xxhash64(text), 32), 5) = 0").first()["text"]
    frame = spark.createDataFrame(docs + russian + [(2000, held_back, "en")], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in keep_known_languages(frame).collect()} == set(range(180))


def test_copies_do_not_crowd_out_a_language(spark):
    rows = [(" ".join(WORDS["fr"]), "fr")] * 2000 + [(" ".join(WORDS["de"]), "de")] * 2000 + [(f"the house {w}", "en") for w in WORDS["en"]]
    assert learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample_docs=20).languages == ["de", "en", "fr"]
