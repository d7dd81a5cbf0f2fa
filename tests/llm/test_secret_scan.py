"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, expr, lit, udf

from hireloom.llm import queries
from hireloom.llm.secret_scan import (
    MASK,
    SecretForest,
    candidate_features,
    redact_secrets,
    scan_secrets,
)
from hireloom.llm.starter_labels import generate_labelled_findings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    read_sample_columns,
    get_query_plan,
)
from tests.support import records, to_sorted_tuples

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_TOKEN = base64.b64encode(
    hashlib.sha256(b"made up").digest(), b"aZ"
).decode()[:36]
PRIVATE_KEY_BLOCK = "-----BEGIN {0}-----\n{1}\n{1}\n-----END {0}-----".format(
    "RSA PRIVATE KEY", ALPHANUMERIC_TOKEN
)
SECRET_CASES = [
    ('session_token = "{}" in the log', HEX_TOKEN),
    ("export STORAGE_KEY={}\n", ALPHANUMERIC_TOKEN),
    ("curl -H 'Authorization: Bearer {}'", ALPHANUMERIC_TOKEN),
    ("é😀 it was pasted as {} by mistake", f"ghp_{ALPHANUMERIC_TOKEN}"),
    ("password: {}", "Tr4ctor#91"),
    ("mysql://root:{}@db.example.org/shop", "k8Vq2mXw7"),
    ("{}", PRIVATE_KEY_BLOCK),
]
NON_SECRET_CASES = [
    ("fixed in commit {} last week", HEX_TOKEN),
    ('"checksum": "{}"', HEX_TOKEN),
    ('api_key = "{}"', "insert_your_key_here"),
    ("token = {}", "${DEPLOY_TOKEN}"),
    ("password = '{}'", "xxxxxxxxxxxxxxxx"),
    ("then call {} again", "loadUserAccountSettings"),
    ("the order {} has shipped", "1234509876543210"),
]


@pytest.fixture(scope="module")
def forest(spark) -> SecretForest:
    return SecretForest.fit(generate_labelled_findings(spark))


def test_masks_secrets_and_preserves_non_secrets(spark, forest):
    cases = SECRET_CASES + NON_SECRET_CASES
    docs_df = documents(
        spark,
        [(n, template.format(value)) for n, (template, value) in enumerate(cases)],
    )
    for row in records(scan_secrets(docs_df, forest)):
        (template, value), (finding,) = cases[row["doc_id"]], row["findings"]
        assert (finding["start"], finding["length"]) == (
            template.index("{}"),
            len(value),
        )
        assert finding["is_secret"] == (row["doc_id"] < len(SECRET_CASES)), row["text"]
        assert row["redacted"] == template.format(
            MASK if finding["is_secret"] else value
        )


def test_file_path_distinguishes_test_fixtures_from_leaks(spark, forest):
    rows = [
        (path, 'db_password = "Garden42!"')
        for path in ("config/live.yml", "tests/test_db.py", None)
    ]
    scanned_df = scan_secrets(
        spark.createDataFrame(rows, "path string, text string"), forest, "path"
    )
    assert [
        MASK in text for _, text in to_sorted_tuples(scanned_df, "path", "redacted")
    ] == [True, False, True]


def test_held_out_accuracy(spark, forest):
    features = candidate_features(*map(col, ["candidate", "before", "after", "path"]))
    holdout_df = generate_labelled_findings(spark, 8000).subtract(
        generate_labelled_findings(spark)
    )
    scored_df = holdout_df.withColumn("x", array(features)).select(
        "is_secret", forest.scores("x")[0] >= 0.5
    )
    outcomes = to_sorted_tuples(scored_df.toDF("truth", "predicted"))
    assert len(outcomes) > 1500 and sum(
        label == predicted for label, predicted in outcomes
    ) > 0.97 * len(outcomes)


def test_handles_edge_case_rows_without_udfs_or_shuffles(spark, forest, capsys):
    template = ' token = "{}"'
    repeated_secrets = template.format(HEX_TOKEN) * 3000
    trailing_secret = LONG_TEXT + template.format(HEX_TOKEN)
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, repeated_secrets), (2, trailing_secret)]
    )
    expected_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (1, template.format(MASK) * 3000),
            (2, LONG_TEXT + template.format(MASK)),
        ],
    )
    assert to_sorted_tuples(redact_secrets(docs_df, forest)) == to_sorted_tuples(
        expected_df
    )
    starts = dict(
        to_sorted_tuples(scan_secrets(docs_df, forest), "doc_id", "findings.start")
    )
    assert (starts[1], starts[900]) == (
        [match.start() for match in re.finditer(HEX_TOKEN, repeated_secrets)],
        [],
    )
    range_df = spark.range(3).selectExpr("string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", get_query_plan(scan_secrets(range_df, forest), capsys)
    )
    assert records(scan_secrets(documents(spark, []), forest)) == []


@pytest.mark.parametrize(
    "label, text", [(None, MASK), (False, HEX_TOKEN), (True, MASK)]
)
def test_fit_handles_single_class_or_unlabelled_findings(spark, label, text):
    schema = (
        "candidate string, before string, after string, path string, is_secret boolean"
    )
    forest = SecretForest.fit(
        spark.createDataFrame(
            [(f"a{n}", None, "", None, label) for n in range(20)], schema
        )
    )
    assert to_sorted_tuples(
        redact_secrets(documents(spark, [(1, HEX_TOKEN)]), forest), "text"
    ) == [(text,)]


def test_load_round_trips_forest_and_rejects_arbitrary_sql(spark, forest, output):
    forest.save(spark, f"{output}/fitted")
    assert SecretForest.load(spark, f"{output}/fitted") == forest
    SecretForest(["if(x[0] <= 1.5D, 0, length(current_user()))"]).save(
        spark, f"{output}/altered"
    )
    with pytest.raises(ValueError, match="does not hold a forest"):
        SecretForest.load(spark, f"{output}/altered")


def test_query_masks_only_assigned_tokens(spark, sample_dir):
    texts = read_sample_columns(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *re.subn('(?i)(?<=token = ")[0-9a-f]{40}', MASK, text))
        for doc_id, text in texts
    ]
    assert any(count for *_, count in expected)
    assert to_sorted_tuples(
        queries.secret_findings(spark, sample_dir), "doc_id", "redacted", "n_secrets"
    ) == sorted(expected)


def make_random_token(seed: object, length: int) -> str:
    return base64.b64encode(hashlib.sha512(repr(seed).encode()).digest()).decode()[
        :length
    ]


def test_private_keys_are_fully_redacted(spark, forest):
    lines = [
        *(make_random_token(i, 64) for i in range(9)),
        make_random_token("last", 10) + "==",
    ]

    def make_key_block(
        key_type: str, headers: str = "", footer: str = "\n-----END {}-----"
    ) -> str:
        return (
            f"-----BEGIN {key_type}-----\n{headers}"
            + "\n".join(lines)
            + footer.format(key_type)
        )

    keys = [
        make_key_block(
            "PGP PRIVATE KEY BLOCK",
            "Comment: https://a.example/b-c\n\n",
            "\n=Ab3x\n-----END {}-----",
        ),
        make_key_block(
            "DSA PRIVATE KEY",
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-EDE3-CBC,{HEX_TOKEN[:16]}\n\n",
        ),
        make_key_block("PRIVATE KEY").replace("\n", "\\n"),
        make_key_block("PRIVATE KEY", footer="").replace("\n", "\\\\n"),
        make_key_block("EC PRIVATE KEY", footer=""),
        make_key_block("RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\n\n", "").replace(
            "\n", "\n> "
        ),
        make_key_block("ENCRYPTED PRIVATE KEY").replace("\n", '\\n" +\n    "'),
        make_key_block("SSH2 ENCRYPTED PRIVATE KEY")
        .replace("-----B", "---- B")
        .replace("Y-----", "Y ----"),
        "Private-Lines: 10\n" + "\n".join(lines),
        make_key_block("RSA PRIVATE KEY", f"{lines[0]}\n" * 20_000, ""),
    ]
    templates = ["é {}\nAnd so it goes on.", 'pem = "{}"']
    cases = [(template, key) for template in templates for key in keys]
    docs_df = documents(
        spark, [(n, template.format(key)) for n, (template, key) in enumerate(cases)]
    )
    redacted = [
        text[:200]
        for _, text in to_sorted_tuples(
            redact_secrets(docs_df, forest), "doc_id", "text"
        )
    ]
    assert redacted == [template.format(MASK) for template, _ in cases]


def test_recall_and_precision_on_cases_not_generated_by_labelling_rules(spark, forest):
    assignments = [
        *[
            'password   = "{}"',
            "'password' => '{}',",
            'password := "{}"',
            "DB_PASS={}",
            "smtp.password={}",
        ],
        *[
            'conf["secret"] = "{}"',
            "  admin_pwd:\t\t{}",
            "<apiKey>{}</apiKey>",
            "const authToken = `{}`;",
        ],
        *[
            "redis://:{}@cache.example:6379",
            "Server=db;Password={};",
            "run --passphrase={} now",
        ],
    ]
    secret_values = [
        "Winter2031!",
        "n0t-my-h0rse",
        "zQ8#kd02Lp",
        "hunter22",
        HEX_TOKEN[:32],
        ALPHANUMERIC_TOKEN[4:28],
    ]
    placeholders = [
        "${DB_PASSWORD}",
        "<your-token>",
        "********",
        "changeme",
        "os.environ.get(",
        "your_password_here",
    ]
    prose = [
        "The first pass: reading the input. The second pass: writing it.",
        "Begin the file with -----BEGIN RSA PRIVATE KEY----- and end it with -----END RSA PRIVATE KEY-----.",
        f"image@sha256:{HEX_TOKEN}",
        f"Merged {HEX_TOKEN} into main",
        "if token == expected_token:",
        "docs/2024/05/release-notes",
    ]
    positives = [
        (template.format(value), template.format(MASK))
        for template in assignments
        for value in secret_values
    ]
    negatives = [
        *(template.format(value) for template in assignments for value in placeholders),
        *prose,
    ]
    docs_df = documents(
        spark, list(enumerate([*(text for text, _ in positives), *negatives]))
    )
    redacted = [
        text
        for _, text in to_sorted_tuples(
            redact_secrets(docs_df, forest), "doc_id", "text"
        )
    ]
    false_negatives = [
        text for text, (_, expected) in zip(redacted, positives) if text != expected
    ]
    false_positives = [
        text
        for text, actual in zip(negatives, redacted[len(positives) :])
        if text != actual
    ]
    assert (false_negatives, false_positives) == ([], [])


def test_sql_trees_match_fitted_model_and_tied_votes_count_as_secrets(spark):
    rng = random.Random(0)
    points = [
        [rng.gauss(0, 1e-5), float(rng.randrange(3)), rng.uniform(-1e9, 1e9)]
        for _ in range(200)
    ]
    train_df = spark.createDataFrame(
        [(x, float(x[0] * x[2] > 0 or x[1] == 2)) for x in points], ["x", "label"]
    )
    model = RandomForestClassifier(numTrees=4, seed=0).fit(
        train_df.withColumn("features", array_to_vector("x"))
    )
    scores = to_sorted_tuples(
        train_df.withColumn("xs", array("x")).select(
            "x", SecretForest.of(model).scores("xs")[0]
        )
    )
    trees = model.trees
    assert scores == [
        (x, sum(tree.predict(Vectors.dense(x)) for tree in trees) / 4)
        for x in sorted(points)
    ]
    assert to_sorted_tuples(
        redact_secrets(documents(spark, [(1, HEX_TOKEN)]), SecretForest(["0", "1"])),
        "text",
    ) == [(MASK,)]


def test_fit_stays_within_codegen_method_size_limit(spark, forest):
    no_fallback_session = spark.newSession()
    no_fallback_session.conf.set("spark.sql.codegen.fallback", "false")
    assert SecretForest.fit(generate_labelled_findings(no_fallback_session)) == forest
    assert no_fallback_session.conf.get("spark.sql.codegen.wholeStage") == "true"


def test_fit_evaluates_each_finding_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def make_candidate(row_id):
        udf_calls.add(1)
        return f"value{row_id}"

    context_cols = (lit("").alias(name) for name in ("before", "after", "path"))
    findings_df = spark.range(20).select(
        make_candidate("id").alias("candidate"),
        *context_cols,
        expr("id < 10 AS is_secret"),
    )
    SecretForest.fit(findings_df, trees=1)
    assert udf_calls.value == 20
