"""Test dump statement validation and parsing. All statements are synthetic, and many are deliberately malformed."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.operators import statements
from linkloom.sources.tables import DUMP_SCHEMAS
from linkloom.workspace import create_small_df
from tests import made_up
from tests.compare import collect_multiset

REDIRECT_SCHEMA = DUMP_SCHEMAS["redirect"]

REJECTION_REASONS = {
    "(1,0,'a','',NULL);": None,
    "(1,0,'a','',NULL),(2,0,bare;text,'),(','\\');');": None,
    "(9223372036854775807,-2147483648,'NULL',NULLS, );": None,
    "(-9223372036854775808,0002147483647,NULLS,'\\\\','\\ ');": None,
    "(-0,000000000000000000000000,'',' VALUES ','');": None,
    "": "syntax",
    ";": "syntax",
    "();": "syntax",
    "(1,0,'a','',NULL)": "syntax",
    "(1,0,'a','',NULL); ": "syntax",
    "(1,0,'a','',NULL); ": "syntax",
    "(1,0,'a','',NULL),": "syntax",
    "(1,0,'a','',NULL),;": "syntax",
    "(1,0,'a','',NULL);(2,0,'a','',NULL);": "syntax",
    "(1,0,'a','',NULL)(2,0,'a','',NULL);": "syntax",
    "(1,0,'a\\','',NULL);": "syntax",
    "(1,0,'a''b','',NULL);": "syntax",
    "(1,0,,'',NULL);": "syntax",
    "(x,0),(1,0,'cut": "syntax",
    "junk VALUES (1,0,'a','',NULL);": "syntax",
    "(1,0,'a','');": "field_count",
    "(x,0,'a','',NULL),(1,0,'a','',NULL,6);": "field_count",
    "('1',0,'a','',NULL);": "bad_value",
    "(+1,0,'a','',NULL);": "bad_value",
    "(1, 0,'a','',NULL);": "bad_value",
    "(1.0,0,'a','',NULL);": "bad_value",
    "(١,0,'a','',NULL);": "bad_value",
    "(NULL,0,'a','',NULL);": "bad_value",
    "(1,0,'a','',NULL),(1,0,NULL,'',NULL);": "bad_value",
    "(9223372036854775808,0,'a','',NULL);": "bad_value",
    "(1,2147483648,'a','',NULL);": "bad_value",
    "(1,-2147483649,'a','',NULL);": "bad_value",
}

TEXT_STRATEGY = st.text(
    st.sampled_from("\\'\",()|;nZ0 \n\0é\U00020000"), max_size=6
) | st.text(max_size=6)
ROW_STRATEGY = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    st.integers(-(2**31), 2**31 - 1),
    TEXT_STRATEGY,
    st.none() | TEXT_STRATEGY,
    TEXT_STRATEGY,
)


def create_lines_df(spark, lines):
    # Force a shuffle so the expressions run in generated code instead of being evaluated by the optimizer.
    return create_small_df(
        spark, [(line,) for line in lines], "line_text STRING"
    ).repartition(2)


def parse_and_collect(spark, *lines):
    return collect_multiset(
        statements.parse_rows(create_lines_df(spark, lines), REDIRECT_SCHEMA).drop(
            "tuple_no"
        )
    )


def test_validation_reports_first_error_per_statement(spark):
    expected_reasons = {
        f"INSERT INTO `redirect` VALUES {values}": reason
        for values, reason in REJECTION_REASONS.items()
    }
    expected_reasons["INSERT INTO `redirect` (1,0,'a','',NULL);"] = "syntax"
    ignored_lines = [
        "",
        " INSERT INTO x VALUES (1);",
        "insert into x VALUES (1);",
        "-- (1,2),(3,4)",
    ]
    validated_df = statements.check_statements(
        create_lines_df(spark, [*expected_reasons, *ignored_lines]), REDIRECT_SCHEMA
    )
    assert (
        dict(validated_df.select("line_text", "reason").collect()) == expected_reasons
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(ROW_STRATEGY, min_size=30, max_size=60))
def test_dump_and_parse_round_trip(spark, rows):
    assert parse_and_collect(
        spark, made_up.build_insert_statement("redirect", rows)
    ) == Counter(rows)


def test_parses_long_statements_and_long_values(spark):
    texts = (made_up.EDGE_CASE_TEXTS + made_up.CONTROL_TEXTS) * 1000 + ["\\'" * 100_000]
    rows = [(n, 0, text, None, text) for n, text in enumerate(texts)]
    assert parse_and_collect(
        spark, made_up.build_insert_statement("redirect", rows)
    ) == Counter(rows)


def test_unquoted_fields_are_preserved_and_unknown_escapes_drop_backslash(spark):
    line = r"INSERT INTO `redirect` (`a`,`b`) VALUES (007,-0,0.50,a\n,'\%\t\N\\n');"
    assert parse_and_collect(spark, line) == Counter(
        [(7, 0, "0.50", "a\\n", "%\tN\\n")]
    )


def test_rejoining_split_tuples_reconstructs_statement(spark):
    line = made_up.build_insert_statement(
        "redirect", [(1, 0, text, None, "") for text in made_up.EDGE_CASE_TEXTS]
    )
    tuples = sorted(
        statements.split_tuples(
            statements.check_statements(create_lines_df(spark, [line]), REDIRECT_SCHEMA)
        ).collect()
    )
    assert (
        f"INSERT INTO `redirect` VALUES {','.join(f'({text})' for _, text in tuples)};"
        == line
    )
