import random
import re

from faultline.llm.quality import quality_report


def brute(text):
    text = text or ""
    w = re.findall(r"[^ \t-\r]+", text)
    grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    hit = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit),
            len(w) < 50 or 100 * len(hit) > 50 * len(w))


def test_measures_equal_brute_force(spark):
    rnd = random.Random(4)
    texts = ["".join(rnd.choice(["a", "é😀", "b|", "#c", "dd", "long" + str(rnd.randrange(50))]) + rnd.choice([" ", " ", "\n", "\t "]) for _ in range(n))
             for n in (0, 1, 2, 3, 4, 5, 9, 30, 60, 150, 300)] + [None, " \n ", "a a a a a", "x\nx\nx"]
    got = quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: brute(t) for i, t in enumerate(texts)}


def test_prose_stays_and_page_furniture_goes(spark):
    prose = " ".join(f"word{i}" for i in range(80)) + "."
    menu = "\n".join(f"Home{i} | News{i} | About{i} | Contact{i}" for i in range(30))
    got = quality_report(spark.createDataFrame([(1, prose), (2, menu), (3, prose + "\nRead more")], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {1: True, 2: False, 3: True}


def test_prose_with_vowel_signs_stays(spark):
    rnd = random.Random(6)
    words = ["हिन्दी में लिखी हुई किताबें पढ़ने से बच्चों की भाषा सुधरती है और दुनिया को देखने की दृष्टि भी मिलती".split(),
             "မြန်မာနိုင်ငံတွင် ကျောင်းသားများသည် စာအုပ်များကို နေ့စဉ် ဖတ်ရှုကြသည် မြို့ကြီးများတွင် စာကြည့်တိုက်များ ရှိသည် ကလေးများအတွက် ပုံပြင်များ".split()]
    texts = ["\n".join(" ".join(rnd.choice(w) for _ in range(10)) for _ in range(8)) for w in words]
    got = quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["clean_chars"] == r["word_chars"], r["kept"]) for r in got} == {0: (True, True), 1: (True, True)}
