"""Synthetic labelled findings to bootstrap the secret classifier until reviewed ones exist.

Values are generated from hashes of the row number and mimic either credentials or common scanner
false positives. None is, or ever was, a real secret.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from hitparade.llm.secret_scan import DICTIONARY

# Context preceding a value: prose, a secret field name, or a non-secret field name.
_PROSE_PREFIXES = (
    "",
    "and then ",
    "we saw that it is ",
    "the result of ",
    "see ",
    "Note: ",
    "passing the ",
)
_KEY_NAMES = (
    "api_key=",
    'token = "',
    "SECRET_KEY: ",
    '"access_token": "',
    "client_secret=",
    "Authorization: Bearer ",
    "export AWS_SECRET_ACCESS_KEY=",
    "my API key is ",
    "password=",
)
_PASSWORD_NAMES = ("password=", 'passwd = "', "DB_PASSWORD: ", '"pwd": "', "secret=")
_NON_SECRET_NAMES = (
    "commit ",
    "sha256:",
    "md5 = ",
    'checksum="',
    "request_id=",
    '"uuid": "',
    "ETag: ",
    "public_key=",
    "data:image/png;base64,",
    "integrity ",
    "order id ",
    "token_id: ",
)
_TOKEN_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "AIza")
_SUFFIXES = ("", "\n", '"\n', '", ', " and the rest", ". Next", " to the")
_PLACEHOLDERS = (
    "${API_KEY}",
    "$DB_PASSWORD",
    "<your-token>",
    "{{secret}}",
    "%PASSWORD%",
    "os.environ[",
    "getenv(",
    "read_token()",
    "xxxxxxxxxxxxxxxxxxxx",
    "********",
    "changeme",
    "YOUR_API_KEY_HERE",
    "required",
    "[SECRET]",
    "0000000000000000",
    "settings.SECRET_KEY",
)
_PRODUCTION_PATHS = (
    "",
    "",
    "web",
    "src/app.py",
    ".env",
    "deploy/prod.yaml",
    "config/database.yml",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/demo.js",
    "package-lock.json",
)


class _RandomSqlBuilder:
    """Builds SQL for pseudorandom values. Each call hashes the row's ``id`` with a new salt."""

    def __init__(self) -> None:
        self._draws = count()

    def number(self, low: int, high: int) -> str:
        return f"int({low} + pmod(xxhash64(id, {next(self._draws)}), {high - low + 1}))"

    def one_of(self, *options: str) -> str:
        return f"elt({self.number(1, len(options))}, {', '.join(options)})"

    def text(self, *options: str) -> str:
        return self.one_of(
            *(f"'{option}'".replace("${", "$' '{") for option in options)
        )

    def _cut(self, template: str, min_len: int, max_len: int | None) -> str:
        hash_expr = f"sha2(concat(id, ' {next(self._draws)}'), 512)"
        return f"left({template.format(hash_expr)}, {self.number(min_len, max_len or min_len)})"

    def hex(self, min_len: int, max_len: int | None = None) -> str:
        return self._cut("{}", min_len, max_len)

    def characters(self, allowed: str, min_len: int, max_len: int | None = None) -> str:
        return self._cut(
            f"regexp_replace(base64(unhex({{}})), '[^{allowed}]', '')", min_len, max_len
        )

    def alphanumeric(self, min_len: int, max_len: int | None = None) -> str:
        return self.characters("A-Za-z0-9", min_len, max_len)

    def digits(self, min_len: int, max_len: int) -> str:
        return self._cut("regexp_replace({}, '[a-f]', '')", min_len, max_len)

    def uuid(self) -> str:
        return f"concat_ws('-', {', '.join(map(self.hex, (8, 4, 4, 4, 12)))})"

    def issued(self) -> str:
        return self.one_of(
            f"'AKIA' || upper({self.characters('A-Za-z2-7', 16)})",
            f"'AKIA' || upper({self.hex(16)})",
            f"{self.text(*_TOKEN_PREFIXES)} || {self.alphanumeric(20, 48)}",
            f"'xoxb-' || {self.digits(10, 13)} || '-' || {self.alphanumeric(24)}",
            f"'eyJ' || {self.alphanumeric(33)} || '.eyJ' || {self.alphanumeric(40, 80)}",
            f"'-----BEGIN PRIVATE KEY-----\n' || {self.alphanumeric(64)}",
        )

    def opaque(self) -> str:
        base64 = self.characters("A-Za-z0-9+/", 24, 64)
        return self.one_of(
            self.hex(12, 24), self.hex(24, 64), self.alphanumeric(16, 48), base64
        )

    def password(self) -> str:
        word = self.one_of(
            f"initcap({self.text(*DICTIONARY)})", self.characters("a-z", 5, 9)
        )
        memorable = f"{word} || {self.digits(1, 4)} || {self.text('', '!', '#x')}"
        return self.one_of(
            memorable, f"{self.alphanumeric(7, 14)} || {self.digits(1, 2)}"
        )

    def long_word(self, min_len: int = 16) -> str:
        word = self.characters("a-z", min_len, 30)
        return self.one_of(word, f"upper({word})", f"initcap({word})")

    def identifier(self) -> str:
        words = f"concat_ws(' ', {', '.join(self.text(*DICTIONARY) for _ in range(4))})"
        joined = f"replace({words}, ' ', {self.text('_', '-', '/')})"
        name = self.one_of(
            joined, f"upper({joined})", f"replace(initcap({words}), ' ', '')"
        )
        return f"{name} || {self.text('', '', '=', '2', '/2024')}"


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 400, start_id: int = 0
) -> DataFrame:
    """Generate ``(path, before, value, after, is_secret)`` rows deterministically from row ids.

    Add your own reviewed findings with ``unionByName``, or use only those once there are enough.
    """
    gen = _RandomSqlBuilder()
    any_path = gen.text(*_PRODUCTION_PATHS, *_SAMPLE_PATHS)
    prod_path = gen.text(*_PRODUCTION_PATHS)
    prose = gen.text(*_PROSE_PREFIXES)
    suffix = gen.text(*_SUFFIXES)
    key_name = gen.text(*_KEY_NAMES)
    password_name = gen.text(*_PASSWORD_NAMES)
    non_secret_name = gen.text(*_NON_SECRET_NAMES)
    url_prefix = gen.text("postgres://admin:", "https://bot:")
    host = gen.text("@db.example.com/app")
    random_id = gen.one_of(gen.hex(16, 64), gen.uuid(), gen.digits(16, 24))
    templates = [
        (
            any_path,
            gen.one_of(prose, prose, key_name, non_secret_name),
            gen.issued(),
            suffix,
            True,
        ),
        (
            any_path,
            key_name,
            gen.one_of(gen.opaque(), gen.opaque(), gen.uuid()),
            suffix,
            True,
        ),
        (prod_path, prose, gen.alphanumeric(32, 48), suffix, True),
        (prod_path, password_name, gen.password(), suffix, True),
        (prod_path, url_prefix, gen.one_of(gen.password(), gen.opaque()), host, True),
        (gen.text(*_SAMPLE_PATHS), password_name, gen.password(), suffix, False),
        (
            any_path,
            password_name,
            gen.password(),
            gen.text(" # dummy", '" (an example)'),
            False,
        ),
        (any_path, non_secret_name, gen.one_of(gen.opaque(), random_id), suffix, False),
        (any_path, prose, random_id, suffix, False),
        (any_path, prose, gen.long_word(), suffix, False),
        (
            any_path,
            gen.text("key: ", "Author: ", "a secret: "),
            gen.long_word(6),
            suffix,
            False,
        ),
        (any_path, gen.one_of(prose, key_name), gen.identifier(), suffix, False),
        (
            any_path,
            gen.one_of(key_name, password_name),
            gen.text(*_PLACEHOLDERS),
            suffix,
            False,
        ),
        (
            any_path,
            url_prefix,
            gen.text("password", "pass", *_PLACEHOLDERS[:5]),
            host,
            False,
        ),
    ]
    row_ids = spark.range(start_id, start_id + rows_per_template, numPartitions=1)
    findings = reduce(
        DataFrame.union, (row_ids.selectExpr(*map(str, exprs)) for exprs in templates)
    )
    return findings.toDF("path", "before", "value", "after", "is_secret")
