"""URL rules, token counts, languages and repeated passages against plain calculations.

All texts, URLs and the two small tokenizers are made up for these tests.
"""

import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from grossnet.llm.language_id import identify_languages, train_languages
from grossnet.llm.repeated_passages import remove_repeated_passages
from grossnet.llm.token_counts import count_tokens
from grossnet.llm.url_rules import PAGE_PATTERNS, SiteRule, judge_urls

SITES = (SiteRule("org/", "allow"), SiteRule("a.org/es/", "block"), SiteRule("a.org/en/1", "block"), SiteRule("com/fr/", "allow"), SiteRule("com/de/", "block"))
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _judged(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for site in SITES:
        rule_host, _, rule_path = site.rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fitting.append((len(site.rule), site.rule, site.verdict))
    if fitting:
        return (host, path, *max(fitting)[1:])
    blocked = any(all(t in url.lower() for t in p.tokens) and re.search(p.pattern, url) for p in PAGE_PATTERNS) if url else False
    return host, path, None, "block" if blocked else "allow"


def test_url_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(5)
    hosts = ["a.org", "A.ORG", "b.a.org", "ba.org", "aorg", "org", "x.com", "com", "xcom", "com.net", "a.org:80", "É.com", ""]
    paths = ["", "/", "/es", "/es/", "/es/1", "/ES/1", "/en/1", "/en/12?x=/de/", "/en/2", "/fr/#/de/", "/de/login", "/login", "/cart/1", "?sessionid=4", "/x?a=1&sessionid=2", "#/login", "//es/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{host}{path}" for host in hosts for path in paths]
    urls += [None, "", "a.org/es/", "://", "http://a.org/es/ http://x.com/de/", "http://x.com/de/" + "long/" * 50_000] + urls[:9]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[3])] * 3, "page_id long, url string").selectExpr("*", "1 AS rule", "'x' AS token", "url AS host")
    found = Counter(tuple(row) for row in judge_urls(pages, SITES).collect())
    assert found == Counter([(i, *_judged(url)) for i, url in enumerate(urls)] + [(None, *_judged(urls[3]))] * 3)
    assert judge_urls(pages.limit(0), SITES).count() == 0


@pytest.mark.parametrize("splits", [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False)], ids=["words", "bytes"])
def test_token_counts_equal_the_library(spark, tmp_path, splits):
    letters = sorted({*pre_tokenizers.ByteLevel.alphabet(), *"abcdé"})
    merges = [("a", "b"), ("ab", "c"), ("d", "d"), ("Ġ", "a")]
    vocab = {token: i for i, token in enumerate([*letters, *[x + y for x, y in merges]])}
    encoder = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    encoder.pre_tokenizer = splits
    encoder.enable_truncation(5)
    encoder.save(str(tmp_path / "tokenizer.json"))
    encoder.no_truncation()
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdé \n\t", k=size)) for size in (1, 7, 40, 300, 400_000)] + [None, "", " \n", "ab" * 100_000, "abc", "abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_tokens")
    found = {row.doc_id: tuple(row)[1:] for row in count_tokens(docs, str(tmp_path / "tokenizer.json"), limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(encoder.encode(text or "", add_special_tokens=False))
        assert found[i] == (len((text or "").encode()), n, n > 100)
    assert count_tokens(docs.limit(0), str(tmp_path / "tokenizer.json")).count() == 0


def test_languages_of_seen_and_unseen_words(spark):
    rng = random.Random(7)
    ends = {"aa": ["ung", "heit", "lich"], "bb": ["cion", "mente", "idad"]}

    def text(lang, size):
        return " ".join("".join(rng.choices("klmnopr", k=4)) + rng.choice(ends[lang]) for _ in range(size))

    known = spark.createDataFrame([(text(lang, 30), lang) for lang in ends for _ in range(60)] + [(None, "aa"), ("", "bb"), ("no language", None)], "text string, lang string")
    model = train_languages(known)
    rows = [(i, text(lang, 8), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(100, text("bb", 60_000), "bb")]
    rows += [(i, odd, "und") for i, odd in enumerate([None, "", " 12 _ 3!\n"], 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert {i: row.lang_pred for i, row in found.items()} == {i: lang for i, _, lang in rows}
    assert all(0 <= row.lang_score <= 1 for row in found.values()) and found[200].lang_score == 0
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = train_languages(known.limit(0))
    assert {row.lang_pred for row in identify_languages(docs, nothing).collect()} == {"und"}


def test_a_kept_word_has_its_counts_in_all_languages(spark):
    rows = [("common " * 50 + "rest " * 50, "aa"), ("common " * 49 + "other " * 51, "bb")]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"), words=3)
    scores = model.scores[model.words["common"]]
    assert len(model.words) == 3 and abs(scores[0] - scores[1]) < 0.05


def test_passages_equal_comparing_all_windows(spark):
    rng = random.Random(8)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(40)] for _ in range(4)]
    texts = []
    for _ in range(60):  # parts of the same passages, cut anywhere, some of one word only
        parts = [p[rng.randint(0, 15) : rng.randint(20, 40)] for p in rng.choices(shared, k=3)] + [["same"] * rng.randint(0, 45)]
        texts.append("\n".join(" ".join(part) for part in parts))
    texts += [None, "", " \t ", "one", texts[0], texts[0]]
    seen, kept = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        kept[i] = [word for at, word in enumerate(words) if at not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {row.doc_id: row for row in remove_repeated_passages(docs, join_all=True).collect()}
    assert {i: WORD.findall(row.text or "") for i, row in found.items()} == kept
    assert all(row.n_removed == len(WORD.findall(texts[i] or "")) - len(kept[i]) for i, row in found.items())
