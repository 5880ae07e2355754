import random
import time

from patmine.llm import language

WORDS = {"en": "the of and with this house water", "de": "der und nicht mit haus wasser schön", "fr": "les des une avec maison eau été"}


def test_broken_pages_take_linear_time():
    for part in ("<!-- x ", "<script> y ", "<a b ", "<html x ", "&amp", "</script  "):
        page = part * (1_000_000 // len(part))
        start = time.monotonic()
        language.HIDDEN.sub(" ", page)
        language.DECLARED.search(page)
        assert time.monotonic() - start < 5
    assert language.HIDDEN.sub("", "a<!-- <b> -->b<script>x</script>c<i>d</i> &lt; <!-- open") == "abcd  "


def test_evidence_is_combined(spark):
    rng = random.Random(4)
    text = lambda lang, n: " ".join(rng.choices(WORDS[lang].split(), k=n))
    docs = spark.createDataFrame([(text(lang, 50), lang) for lang in WORDS for _ in range(20)] + [(None, "en"), ("x", None)], "text string, lang string")
    rows, truth = [], {}
    for i in range(400):
        lang = rng.choice(list(WORDS))
        said = lang if rng.random() < 0.9 else "en"
        rows.append((i, f"https://www.{lang}site.example.org/{i}", f'<html lang="{said}-XX"><script>the of and</script><p>{text(lang, rng.choice([0, 1, 30]))}</p>', "x"))
        truth[i] = lang
    pages = spark.createDataFrame(rows + [(None, None, None, ""), (900, "no address", "", "")], "page_id long, url string, html string, text string")
    got = language.identify(pages, docs).collect()
    assert len(got) == 402 and all(r.lang in WORDS for r in got)
    right = [r.lang == truth[r.page_id] for r in got if r.page_id in truth]
    by_text = [r.text_lang == truth[r.page_id] for r in got if r.page_id in truth]
    assert sum(right) / len(right) > 0.97 > sum(by_text) / len(by_text)
    assert language.identify(pages.limit(0), docs).count() == 0
    assert {r.lang for r in language.identify(pages, docs.limit(0)).collect()} == {None}
