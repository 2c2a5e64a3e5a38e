"""Test that join-based keyword matching gives the same results as evaluating the rules sequentially."""

import random
from datetime import date

from funnelmart.operators import restatement, rule_books
from funnelmart.operators.keyword_rules import RULE_SCHEMA, RuleIndex
from funnelmart.queries.defaults import SETTINGS
from tests.comparing import rows
from tests.samples import A, B, C, make_df, make_lead, make_invoice_line, model, table


def test_first_matching_active_rule_takes_precedence(spark, as_if_large):
    rng = random.Random(0)
    days = [None, *(date(2026, month, 1) for month in (1, 2, 3))]

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("aaaaAbbễỄ🌸.( \n", k=rng.randint(1, max_length)))

    rules = [
        (
            n % 2,
            rng.choice(["channel"] * 5 + ["product"]),
            -n,
            f"rule {n}",
            keywords,
            *rng.choices(days, k=2),
        )
        for n in range(600)
        for keywords in [[generate_text(11) for _ in range(rng.randint(1, 3))]]
    ]
    keyword_texts = ["x".join(rule[4]) for rule in rules[::4]]
    texts = [
        None,
        "",
        *keyword_texts,
        *(generate_text(30) for _ in range(100)),
        *["aa"] * 100,
    ]
    cases = [(n, n % 2, text, rng.choice(days)) for n, text in enumerate(texts)]

    def get_expected_label(
        rule_set_id: int, text: str | None, day: date | None
    ) -> str | None:
        for (
            candidate_set_id,
            kind,
            _,
            label,
            keywords,
            valid_from,
            valid_to,
        ) in reversed(rules):
            is_active = (not valid_from or day and valid_from <= day) and (
                not valid_to or day and day <= valid_to
            )
            if (candidate_set_id, kind) == (rule_set_id, "channel") and is_active:
                if all(keyword.upper() in (text or "").upper() for keyword in keywords):
                    return label
        return None

    index = RuleIndex(spark.createDataFrame(rules, RULE_SCHEMA))
    cases_df = make_df(
        spark, **dict(zip(("n", "book", "typed", "seen_on"), map(list, zip(*cases))))
    )
    labelled_df = index.label(
        cases_df, "channel", "channel", "upper(typed)", "seen_on", "n"
    )
    expected = [(n, get_expected_label(*case)) for n, *case in cases]
    assert (
        rows(labelled_df, "n", "channel") == expected
        and len({label for _, label in expected}) > 15
    )


def test_restatement_scales_to_50k_rules_with_one_candidate_per_text(spark):
    campaign_rules_df = spark.range(50_000).selectExpr(
        "id AS row_seq",
        "7 AS version",
        "'channel' AS kind",
        "'campaign ' || id AS label",
        "array('promotion', format_string('code %05d', id)) AS keywords",
        "date(NULL) AS valid_from",
        "valid_from AS valid_to",
    )
    funnel_model = model(
        spark,
        leads=[
            make_lead("01/02/2026", A, "Promotion, code 49999"),
            make_lead("01/02/2026", B, "CODE 00012 or code 00007 promotion"),
            make_lead("01/02/2026", C, "code 00007"),
        ],
        invoice_lines=[make_invoice_line("I1", "02/02/2026", A, 5)],
    )
    rule_sets = rule_books.build_rule_sets_from_table(campaign_rules_df, SETTINGS)
    restated_df = restatement.restate_metrics(
        funnel_model.master,
        funnel_model.lines,
        table(spark, "source_aliases"),
        rule_sets,
    )
    channels_df = restated_df.filter(
        "dimension = 'channel' AND rule_version = 'version_7'"
    )
    assert rows(channels_df, "label", "leads", "revenue") == [
        ("campaign 49999", 1, 5),
        ("campaign 7", 1, 0),
        ("other", 1, 0),
    ]
    texts_df = spark.range(2000).selectExpr(
        "format_string('PROMOTION CODE %05d', id * 25) AS text"
    )
    assert rule_sets.index.candidates(texts_df, "channel").count() == 2000
