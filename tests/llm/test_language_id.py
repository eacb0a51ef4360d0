import pytest
from pyspark.sql import functions as F

from storemetrics.llm.language_id import (
    drop_unidentified,
    identify_languages,
    page_evidence,
    train_text_model,
)
from storemetrics.llm.web_pages import extract_domain, extract_host, extract_suffix
from storemetrics.session import create_local_df
from tests.llm.corpora import create_docs_df, generate_text, with_conflicting_columns
from tests.support import rows

# A word that is equally frequent in both synthetic languages.
SHARED = "hhh"


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_text(n, 400, lang)[:1000] + f" {SHARED}" * 9, lang)
        for n, lang in enumerate(["aa", "bb"] * 5)
    ]
    return train_text_model(
        create_docs_df(spark, [*docs, (20, "unlabelled", None), (21, None, "AA-x")])
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    hosts_by_lang = {
        "aa": ["blog.one.test", "one.aa"],
        "bb": ["blog.two.test", "two.bb"],
    }
    known_pages = [
        (
            "known",
            generate_text(100 + n, 30, lang),
            "template" if lang == "bb" else None,
            host,
        )
        for lang, hosts in hosts_by_lang.items()
        for host in hosts
        for n in range(40)
    ]
    cases = [
        ("nothing else", SHARED, None, None),
        ("declared aa", SHARED, "AA-latn", None),
        ("declared bb", SHARED, "bb", None),
        ("learnt declaration", SHARED, "template", None),
        ("host aa", SHARED, None, "blog.one.test"),
        ("host bb", SHARED, None, "blog.two.test"),
        ("domain bb", SHARED, None, "new.two.test"),
        ("suffix aa", SHARED, None, "new.aa"),
        ("suffix bb", SHARED, None, "new.bb"),
        ("text wins", generate_text(7, 60), "bb", "blog.two.test"),
        ("foreign", "совсем другой язык без знакомых букв", "aa", "one.aa"),
        ("no letters", "12 + 3", "aa", "one.aa"),
        ("null", None, "aa", "one.aa"),
    ]
    evidence = create_local_df(
        spark,
        known_pages + cases,
        "`case.name` string, text string, declared string, host string",
    )
    predictions = identify_languages(
        evidence.withColumns({"vote": F.lit("extra"), "kept": F.lit("extra")}), model
    )
    assert predictions.columns == [
        "case.name",
        "vote",
        "language",
        "confidence",
        "text_language",
        "kept",
    ]
    return {row["case.name"]: row for row in predictions.toArrow().to_pylist()}


@pytest.mark.parametrize(
    "case",
    [
        "declared aa",
        "declared bb",
        "host aa",
        "host bb",
        "domain bb",
        "suffix aa",
        "suffix bb",
    ],
)
def test_each_evidence_type_resolves_ambiguous_text(verdicts, case):
    assert (verdicts[case]["language"], verdicts[case]["kept"]) == (case[-2:], True)


def test_known_host_gives_higher_confidence_than_domain(verdicts):
    assert verdicts["host bb"]["confidence"] > verdicts["domain bb"]["confidence"]
    assert not verdicts["nothing else"]["kept"]


def test_learns_language_of_declared_tag_from_texts(verdicts):
    assert verdicts["learnt declaration"]["language"] == "bb"


def test_long_text_overrides_conflicting_metadata(verdicts):
    assert (verdicts["text wins"]["language"], verdicts["text wins"]["kept"]) == (
        "aa",
        True,
    )


@pytest.mark.parametrize("case", ["foreign", "no letters", "null"])
def test_rejects_texts_with_undetermined_language(verdicts, case):
    assert (verdicts[case]["language"], verdicts[case]["kept"]) == ("und", False)


def test_drops_unidentified_docs_and_leaves_others_unchanged(spark, model, as_if_large):
    valid_docs = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40), None, None),
        (3, generate_text(3, 40, "bb"), "aa"),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*valid_docs, (1, "12345"), (None, None), (5, "")])
    )
    assert rows(drop_unidentified(docs, model)) == rows(
        with_conflicting_columns(create_docs_df(spark, valid_docs))
    )


def test_extracts_text_and_declared_language_from_html(spark):
    # Synthetic pages, some with malformed HTML.
    pages = [
        (
            1,
            None,
            '<HTML class="x" LANG="de-AT"><script>var a="</p>"</script><nav>menu</nav><p>eins&amp;zwei',
        ),
        (
            2,
            None,
            "<html data-lang=fr><meta content='es' http-equiv=Content-Language>uno <!-- open",
        ),
        (3, None, "a < b"),
        (4, None, None),
    ]
    actual = page_evidence(
        create_local_df(spark, pages, "id int, url string, html string"), "id"
    )
    assert [
        ((text or "").split(), declared) for _, text, declared, _ in rows(actual)
    ] == [
        (["eins", "zwei"], "de"),
        (["uno"], "es"),
        (["a", "<", "b"], None),
        ([], None),
    ]


def test_parses_urls_into_host_domain_and_suffix(spark):
    # Synthetic URLs.
    expected = {
        "HTTPS://me@Shop.Example.DE.:8080/a.b?c": (
            "shop.example.de",
            "example.de",
            "de",
        ),
        "www.example.co.uk/x": ("www.example.co.uk", "example.co.uk", "co.uk"),
        "http://192.0.2.1/": ("192.0.2.1", None, None),
        "http://localhost": ("localhost", None, None),
        "": (None, None, None),
    }
    host = extract_host(F.col("url"))
    urls = create_local_df(spark, [(url,) for url in expected], "url string")
    assert {
        row[0]: row[1:]
        for row in rows(
            urls.select("url", host, extract_domain(host), extract_suffix(host))
        )
    } == expected
