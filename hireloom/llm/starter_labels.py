"""Small synthetic datasets for training the URL and secret models until real labels are available.

Both are generated deterministically from the word lists below and hashes of the row id. All hosts
use reserved example domains, and none of the credentials are real.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    elt,
    expr,
    format_string,
    initcap,
    left,
    lit,
    md5,
    regexp_replace,
    repeat,
    replace,
    sha2,
    unhex,
    upper,
    when,
)

from hireloom.llm.expressions import constant_array
from hireloom.llm.secret_scan import COMMON_WORDS

# Words typical of gambling, drug, adult, piracy, scam, spam and advertising sites.
BLOCKED_WORDS = (
    "casino poker bets betting slots jackpot roulette lottery pills viagra steroids meds adult porn "
    "xxx escort camgirls torrent warez keygen cracked payday giveaway phishing spam linkfarm "
    "clickbait ads adserver popunder adtrack"
).split()
# Words typical of benign sites.
BENIGN_WORDS = (
    "news daily journal science library museum school university wiki docs forum garden recipes "
    "kitchen travel weather history music books city health sports open code research archive "
    "language art photo nature finance careers review guide world home market studio"
).split()
# Hard negatives: benign words that share most of their letters with a blocked word.
LOOKALIKE_WORDS = (
    "casing amino broker pocket sherbets diabetes better setting plots jacket teapot baguette battery "
    "potter lotus pillow skills niagara asteroids media consult port resort camera current torch "
    "software oxygen backed payroll takeaway fishing spanish linked uploads roads threads observer "
    "thunder soundtrack tracker"
).split()
# Words common to both blocked and benign sites.
NEUTRAL_WORDS = "best top free online my the go get hub net web zone club site now plus 24 365".split()

# Text that precedes a credential, a benign digest or id, and an arbitrary value in prose.
SECRET_PREFIXES = (
    'api_key = "',
    "API_KEY=",
    '"access_token": "',
    "token: ",
    "auth_token = '",
    'client_secret="',
    "SECRET_KEY = '",
    "password: ",
    'db_password = "',
    "Authorization: Bearer ",
    "postgres://app:",
    "the secret key ",
    "'passwd' => '",
    'secret := "',
    "MAIL_PASS=",
    "<password>",
    "passphrase     = ",
)
DIGEST_PREFIXES = (
    "commit ",
    "sha256: ",
    'checksum = "',
    '"id": "',
    "request_id=",
    'ETag: "',
    '"integrity": "',
    "md5 ",
    'hash = "',
    "revision: ",
)
PROSE_PREFIXES = (
    "",
    "as shown in ",
    "and then the ",
    "see also ",
    "number ",
    "\n",
    "| ",
    "result = ",
    "of ",
)
SUFFIXES = (
    "",
    '"',
    '",\n',
    "\n",
    " and so on",
    "' # set at start",
    ".",
    "@db.example.com/main",
    '" in the',
)
PATHS = (
    "",
    "web",
    "src/app.py",
    "config/settings.yml",
    ".env",
    "deploy/run.sh",
    "lib/client.js",
)
TEST_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "src/fixtures/users.json",
)
# Private key types, their optional headers, and the ways their line breaks may be encoded.
KEY_TYPES = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)
KEY_HEADERS = (
    "",
    "",
    "\n",
    "Version: 2\n\n",
    "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n",
)
LINE_BREAKS = ("\n", "\n", "\r\n", "\\n", "\n    ", " ")


def generate_labelled_urls(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `url` and `blocked` columns. Every third URL has a blocked word in its host (usually) or path.

    Many of the others contain a benign lookalike. Short blocked words appear only as standalone tokens.
    """
    blocked = col("id") % 3 == 0
    in_host = _random_index("where", 5) > 0

    def random_word(salt: str) -> Column:
        random_letters = _text(salt, "[a-z]", 3 + _random_index(f"{salt} length", 7))
        return _random_column(
            f"{salt} kind",
            _random_literal(salt, BENIGN_WORDS),
            _random_literal(salt, NEUTRAL_WORDS),
            random_letters,
        )

    def random_slug(salt: str, is_blocked: Column) -> Column:
        benign_word = when(
            _random_index(f"{salt} alike", 3) == 0,
            _random_literal(salt, LOOKALIKE_WORDS),
        ).otherwise(random_word(salt))
        blocked_word = _random_literal(salt, BLOCKED_WORDS)
        extra_word = random_word(f"{salt} other")
        main_word = when(is_blocked, blocked_word).otherwise(benign_word)
        separator = when(is_blocked & (F.length(blocked_word) <= 4), "-").otherwise(
            _random_literal(f"{salt} joint", ["", "-"])
        )
        return _random_column(
            f"{salt} form",
            main_word,
            concat(main_word, separator, extra_word),
            concat(extra_word, separator, main_word),
        )

    url = concat(
        lit("https://"),
        _random_literal("subdomain", ["", "", "www.", "m.", "blog.", "shop.", "cdn."]),
        random_slug("host", blocked & in_host),
        _random_literal(
            "domain",
            [".example.com", ".example.net", ".example.org", ".example", ".test"],
        ),
        _random_literal(
            "section",
            ["/", "/en/", "/de/", "/fr/", "/es/", "/ko/", "/posts/", "/2024/05/"],
        ),
        when(
            in_host & (_random_index("numbered", 2) == 0),
            _random_index("page", 100_000).cast("string"),
        ).otherwise(random_slug("page", blocked & ~in_host)),
        _random_literal("ending", ["", "/", ".html", ".php", "?page=2"]),
    )
    return spark.range(0, count, 1, 1).select(
        url.alias("url"), blocked.alias("blocked")
    )


def generate_labelled_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate typical secret-scan findings with `before`, `candidate`, `after`, `path` and `is_secret`.

    A key in a well-known format is always a secret. A random value is a secret if it follows a
    secret prefix, and so is a password unless it is in a test path. Identifiers, placeholders and
    long numbers are never secrets.
    """
    alphanumeric = "[A-Za-z0-9]"
    length = 20 + _random_index("length", 30)
    digest = left(
        sha2(_seed("digest"), 256),
        _random_literal("digits", ["24", "32", "40", "64"]).cast("int"),
    )
    first, second, third = (
        _random_literal(salt, COMMON_WORDS) for salt in ("first", "second", "third")
    )
    topic = _random_literal("topic", BENIGN_WORDS)
    subject = _random_literal("subject", BENIGN_WORDS)
    number = _random_index("number", 10_000).cast("string")
    templates_by_kind = {
        "known": [
            concat(
                _random_literal("start", ["ghp_", "sk-", "sk_live_", "xoxb-", "AIza"]),
                _text("key", alphanumeric, length),
            ),
            concat(lit("AKIA"), _text("key", "[A-Z2-7]", 16)),
            concat_ws(
                ".",
                *(
                    concat(lit("eyJ"), _text(part, alphanumeric, length))
                    for part in "abc"
                ),
            ),
        ],
        "block": [_random_key_block()],
        "random": [
            digest,
            upper(digest),
            _text("key", alphanumeric, length - 4),
            concat(_text("key", "[A-Za-z0-9+/]", length), lit("=")),
            regexp_replace(
                md5(_seed("uuid")), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
            ),
        ],
        "password": [
            concat(
                initcap(topic), number, _random_literal("sign", ["!", "#", "%", ""])
            ),
            concat(topic, number),
            concat(
                _text("key", alphanumeric, 6 + _random_index("length", 9)),
                _random_literal("sign", ["!7", "@x", "&2", "4"]),
            ),
        ],
        "name": [
            concat(first, initcap(second), initcap(subject), initcap(third)),
            concat_ws("_", lit("your"), first, second, lit("here")),
            format_string("${%s}", upper(concat_ws("_", first, second))),
            format_string("<%s-%s>", first, subject),
            format_string("%s.%s_%s(", first, second, third),
            concat(
                _random_literal("start", ["", "", "sk-", "ghp_"]),
                repeat(_random_literal("filler", list("xX*0")), length),
            ),
            concat(topic, subject),
            concat(first, second),
        ],
        "other": [
            left(conv(left(digest, lit(16)), 16, 10), 16 + _random_index("length", 4)),
            concat_ws("-", topic, subject, first, number),
            concat_ws("/", topic, number, subject, second),
            concat(initcap(topic), initcap(subject), initcap(first)),
        ],
    }
    kind = _random_literal(
        "kind",
        [
            "known",
            "block",
            *["random"] * 3,
            "password",
            "password",
            "name",
            "name",
            "other",
        ],
    )
    candidate = coalesce(
        *(
            when(kind == name, _random_column("shape", *templates))
            for name, templates in templates_by_kind.items()
        )
    )
    has_secret_prefix = (kind == "password") | (
        (kind != "other") & (_random_index("announced", 2) == 0)
    )
    in_test = _random_index("in test", 5) == 0
    benign_prefix = _random_column(
        "lead kind",
        _random_literal("lead", DIGEST_PREFIXES),
        _random_literal("lead", PROSE_PREFIXES),
    )
    prefix = when(
        has_secret_prefix, _random_literal("lead", SECRET_PREFIXES)
    ).otherwise(benign_prefix)
    is_secret = kind.isin("known", "block") | (
        has_secret_prefix & ((kind == "random") | ((kind == "password") & ~in_test))
    )
    return spark.range(0, count, 1, 1).select(
        concat_ws(" ", _random_literal("earlier", COMMON_WORDS), subject, prefix).alias(
            "before"
        ),
        candidate.alias("candidate"),
        _random_literal("ending", SUFFIXES).alias("after"),
        when(in_test, _random_literal("path", TEST_PATHS))
        .otherwise(_random_literal("path", PATHS))
        .alias("path"),
        is_secret.alias("is_secret"),
    )


def _random_key_block() -> Column:
    """Generate a fake private key block with 1 to 30 body lines and an optional END line."""
    key_type = _random_literal("key kind", KEY_TYPES)
    line = concat(_text("key", "[A-Za-z0-9+/]", 64), lit("\n"))
    footer = when(
        _random_index("whole", 4) > 0, format_string("-----END %s-----", key_type)
    ).otherwise("")
    body = repeat(line, 1 + _random_index("lines", 30))
    block = format_string(
        "-----BEGIN %s-----\n%s%s%s",
        key_type,
        _random_literal("headers", KEY_HEADERS),
        body,
        footer,
    )
    return replace(block, lit("\n"), _random_literal("break", LINE_BREAKS))


def _seed(salt: str) -> Column:
    return expr(f"concat('{salt}', id)")


def _random_index(salt: str, n_choices: int) -> Column:
    return expr(f"int(pmod(xxhash64('{salt}', id), {n_choices}))")


def _random_literal(salt: str, values: Sequence[str]) -> Column:
    return constant_array(values, "string")[_random_index(salt, len(values))]


def _random_column(salt: str, *columns: Column) -> Column:
    return elt(_random_index(salt, len(columns)) + 1, *columns)


def _text(salt: str, char_class: str, length: Column | int) -> Column:
    """Generate a pseudo-random string from the regex character class `char_class`."""
    random_chars = base64(unhex(sha2(_seed(salt), 512)))
    return left(regexp_replace(random_chars, f"[^{char_class[1:]}", ""), lit(length))
