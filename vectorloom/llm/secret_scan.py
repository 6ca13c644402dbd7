"""Secret scan: candidate strings by pattern, false positives removed by a random forest.

Candidates are all values after an assignment sign (``=``, ``:``, ``=>``), after
a named option, tag, statement or ``Basic`` header, passwords in connection
strings, whole private keys, and long strings. The forest judges them by
length, changes between letters and digits, share of dictionary words, path
signs and the words around them. Everything runs in DataFrame functions and
stock ``pyspark.ml`` stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import read_table

REDACTED = "[SECRET]"
# A value ends before the next assignment of a list (a=1&b=2), and before closing signs at its end.
_NEXT = r"""[&;,?({\[]["']?[\w.\-]++["']?\s*+[=:]"""
_CLOSING = r"""[,;.)\]}]{1,3}(?:[\s"']|$)|\\{1,4}["']"""
_LONG = r"[A-Za-z0-9+/_\-]{16,}+"


def _phrase(quote: str) -> str:
    """A quoted value with spaces, unless candidates of their own lie in it."""
    inner = rf"[^{quote}\r\n]"
    return rf"(?<={quote})(?=[^{quote}\s]++[^\S\r\n])(?!{inner}*?(?:[=:]|{_LONG})){inner}++(?={quote})"


_VALUES = (
    _phrase('"'),
    _phrase("'"),
    r"[A-Za-z][A-Za-z0-9+.\-]*+(?=://)",
    r"[A-Za-z_][\w.\-]*+(?==[^=\s])",
    rf"""(?:(?!{_NEXT}|{_CLOSING})[^\s"'])++""",
)
_NAMES = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_\-]?key|access[_\-]?key|credentials?)"
_SCHEME = r"(?i:basic|bearer)[^\S\r\n]++"
#: What names a secret without an assignment sign: an option, a tag, a header's scheme, or a statement.
_NAMED = (
    rf"(?i:(?<![\w\-])--?(?:\w{{1,20}}-){{0,3}}{_NAMES}[^\S\r\n]++|<(?:\w{{1,20}}[:\-]){{0,3}}{_NAMES}>|\b{_NAMES}[^\S\r\n]++(?:is|was)[^\S\r\n]++)"
    rf"|(?<=:)[^\S\r\n]*+[\"']?{_SCHEME}"
)
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^\-]++(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
#: Groups 2, 4 and 6 lead to the candidates in groups 3, 5 and 7; groups 1 and 8 are candidates without a lead.
CANDIDATE = (
    rf"({_KEY_BLOCK})"
    r"""|((?<=:)//[^\s/@:"']*+:)([^\s/"']+(?=@))"""
    rf"""|({_NAMED})((?!{_SCHEME})[^\s"'<]++)"""
    rf"""|((?<=[=:])(?!(?<=:)//|[=:])>?\s*+\\*+["']?)({"|".join(_VALUES)})"""
    rf"""|((?<![A-Za-z0-9+/_\-]){_LONG}(?:={{1,2}}(?![\w"']))?)"""
)
#: Characters before and after a candidate that count as its neighbourhood.
BEFORE, AFTER = 48, 24
#: A candidate's neighbourhood is looked for in so many parts before it.
PARTS_BEFORE = 15
#: Lengths are added up in blocks of so many parts, so that texts with many candidates stay cheap.
PART_BLOCK = 256
_MARK = "\u0001"

DICTIONARY = (
    "access account address admin article auth bean build change class client code config configuration data default "
    "dist docs error example factory file handler home http index insert item library list long main manager message "
    "method model module name number oauth object option order package page param password path placeholder please python "
    "query release report request response result sample secret server service share status string system table test "
    "thread title token type update user value version widget word your"
).split()
#: Words that made-up findings are put together from.
PLAIN_WORDS = (
    "the this river summer a mountain yellow quickly an people water we some dragon winter he open house never story "
    "in morning they garden bridge it simple paper three window all music travel small forest letter you weather "
    "number market silver after history doctor green family school north science many problem government"
)
SECRET_WORDS = r"token|secret|passw|pwd|api.?key|access.?key|private|credential|bearer|auth(?!or)"
HARMLESS_WORDS = r"sha\d|md5|commit|hash|checksum|digest|uuid|revision|etag|integrity|version|order|number|request|http"
#: How keys of well-known services begin.
KEY_STARTS = r"^(AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|[rs]k_live_|npm_|SG\.|eyJ|-----BEGIN)"


def finding_features() -> dict[str, Column]:
    """What the forest reads of a finding's ``value``, ``before`` and ``after``."""
    value, before, after = F.col("value"), F.col("before"), F.col("after")
    without = lambda pattern, text=value: F.length(F.regexp_replace(text, pattern, "")) / F.length("value")
    changes = F.regexp_extract_all("value", F.lit(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[a-z])[A-Z]"), F.lit(0))
    return {
        "length": F.length("value"),
        "changes": F.size(changes) / F.length("value"),
        "digits": 1 - without("[0-9]"),
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / F.length("value"),
        "dictionary": 1 - without("|".join(sorted(DICTIONARY, key=len, reverse=True)), F.lower("value")),
        "path": 1 - without(r"[/\-_.]") + before.rlike(r"[/\\.]$").cast("int"),
        "capitals": 1 - without("[A-Z]"),
        "other_signs": 1 - without(r"[^A-Za-z0-9\s]"),
        "spaces": 1 - without(r"\s"),
        "key_start": value.rlike(KEY_STARTS).cast("int"),
        "assigned": before.rlike(r"""[=:]>?\s*\\*["']?$""").cast("int"),
        "quoted": before.rlike(r"""["']$""").cast("int"),
        "named_secret": F.lower("before").rlike(rf"""({SECRET_WORDS})[\w.\-]*["'\\]*\s*[=:]+>?\s*\\*["']?$""").cast("int"),
        "named_otherwise": before.rlike(f"(?:{_NAMED})$").cast("int"),
        "code": value.rlike(r"^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*(?:\(|\.[A-Za-z_]+$)").cast("int"),
        "login": (before.rlike(r"://[^\s/@:]*:$") & after.startswith("@")).cast("int"),
        "secret_word": F.lower("before").rlike(SECRET_WORDS).cast("int"),
        "harmless_word": F.lower("before").rlike(HARMLESS_WORDS).cast("int"),
    }


def text_parts(text: Column) -> Column:
    """A text cut at its candidates: parts 0, 2, ... are plain, parts 1, 3, ... are candidates.

    Characters U+0001 become spaces. NULL stays NULL.
    """
    plain = F.translate(text, _MARK, " ")
    return F.split(F.regexp_replace(plain, CANDIDATE, f"$2$4$6{_MARK}$1$3$5$7$8{_MARK}"), _MARK)


def candidates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per candidate: ``key``, ``start`` (character, from 0), ``value``, ``before`` and ``after``."""
    cut = docs.select(F.col(key), text_parts(F.col("text")).alias("parts")).where(F.size("parts") > 1)
    cut = cut.withColumn("sizes", F.transform("parts", F.length))
    add_up = lambda lengths: F.aggregate(lengths, F.lit(0), lambda total, size: total + size)
    block_starts = F.sequence(F.lit(1), F.size("sizes"), F.lit(PART_BLOCK))
    cut = cut.withColumn("blocks", F.transform(block_starts, lambda at: add_up(F.slice("sizes", at, F.lit(PART_BLOCK)))))
    parts, sizes, blocks = F.col("parts"), F.col("sizes"), F.col("blocks")
    whole_blocks = lambda at: F.floor(at / PART_BLOCK).cast("int")
    nearest = lambda at: F.slice(parts, F.greatest(at - PARTS_BEFORE + 1, F.lit(1)), F.least(at, F.lit(PARTS_BEFORE)))
    found = F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1, F.lit(2)),
        lambda at: F.struct(
            (
                add_up(F.slice(blocks, F.lit(1), whole_blocks(at)))
                + add_up(F.slice(sizes, whole_blocks(at) * PART_BLOCK + 1, at % PART_BLOCK))
            ).alias("start"),
            F.get(parts, at).alias("value"),
            F.substring(F.array_join(nearest(at), ""), -BEFORE, BEFORE).alias("before"),
            F.substring(F.get(parts, at + 1), 1, AFTER).alias("after"),
        ),
    )
    return cut.select(key, F.explode(found).alias("c")).select(key, "c.*")


def labelled_findings(spark: SparkSession, rows: int = 9_000) -> DataFrame:
    """Training findings (``value``, ``before``, ``after``, ``label``), built by rule; every one is made up."""
    hexes = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(hexes))
    letters = F.regexp_replace(base64, "[+/=]", "x")
    digits = F.substring(F.regexp_replace(hexes, "[a-f]", ""), 1, 16)
    uuid = F.concat_ws("-", *[F.substring(hexes, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    turn = F.xxhash64("id")
    pick = lambda words, shift=0: F.element_at(
        F.split(F.lit(words), " "), (F.pmod(F.shiftright(turn, shift), F.lit(len(words.split()))) + 1).cast("int")
    )
    short = F.substr(letters, F.lit(1), (F.pmod(turn, F.lit(10)) + 6).cast("int"))
    no_digit = F.translate(letters, "0123456789", "kQzRwXjVbN")
    chosen = F.concat(F.initcap(pick(PLAIN_WORDS)), F.substring(digits, 1, 4), pick("! !x # $ ? _a @1 %"))
    plain, phrase = pick(PLAIN_WORDS), F.concat_ws(" ", *[pick(PLAIN_WORDS, 8 * k) for k in range(4)])
    cases = [
        (1, 'token = "', F.substring(hexes, 1, 40)),
        (1, 'TOKEN = "', F.upper(F.substring(hexes, 1, 40))),
        (1, "api_key: ", F.substring(letters, 1, 32)),
        (1, "export SECRET_KEY=", base64),
        (1, "access key ", F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16)))),
        (1, "Authorization: Bearer ", F.concat(letters, F.substring(hexes, 1, 20))),
        (1, 'password: "', F.substring(letters, 1, 14)),
        (1, "DB_PASSWORD=", chosen),
        (1, "password: ", chosen),
        (1, "passwd=", short),
        (1, "password: ", F.lower(short)),
        (1, "?token=", short),
        (1, "'password' => '", short),
        (1, 'password =  "', short),
        (1, '"secret": "', chosen),
        (1, 'password = "', plain),
        (1, 'password = "', phrase),
        (1, "postgres://app:", short, "@db"),
        (1, "DATABASE_URL=mysql://root:", chosen, "@db"),
        (1, "amqp://user:", plain, "@mq"),
        (1, "access key ", F.concat(F.lit("AKIA"), F.upper(F.substring(no_digit, 1, 16)))),
        (1, "", F.concat(F.lit("AKIA"), F.upper(F.substring(no_digit, 1, 16)))),
        (1, "", F.concat(F.lit("AKIA"), F.upper(F.substring(letters, 1, 16)))),
        (1, "auth_token=", F.substring(no_digit, 1, 24)),
        (1, "secret ", F.substring(no_digit, 1, 32)),
        (1, "mysql -u root --password ", chosen),
        (1, "deploy --api-key ", F.substring(letters, 1, 20)),
        (1, "login --token ", short),
        (1, "<password>", chosen, "</passwor"),
        (1, "<secret>", short, "</secret>"),
        (1, "my password is ", chosen),
        (1, "the token was ", F.substring(letters, 1, 18)),
        (1, "Authorization: Basic ", F.base64(F.substring(letters, 1, 15).cast("binary"))),
        (1, "", F.concat(F.lit("-----BEGIN RSA PRIVATE KEY-----\n"), base64, F.lit("\n"), base64, F.lit("\n-----END RSA PRIVATE KEY-----"))),
        (1, "GITHUB=", F.concat(pick("ghp_ gho_ ghs_ npm_"), F.substring(letters, 1, 36))),
        (1, "key: ", F.concat(pick("sk_live_ rk_live_ xoxb- glpat- AIza sk-"), F.substring(letters, 1, 28))),
        (1, "", F.concat(pick("ghp_ sk_live_ xoxb- glpat- AIza sk-"), F.substring(letters, 3, 30))),
        (0, "one secret: ", F.initcap(plain)),
        (0, "the secret: ", F.initcap(plain)),
        (0, "my password is ", pick("wrong gone not too weak old safe lost required the long")),
        (0, "the secret is ", plain),
        (0, "the token was ", pick("invalid expired a the not revoked missing")),
        (0, "--password ", pick("is and or <password> $PASSWORD PASSWORD to")),
        (0, "auth: ", pick("OAuth2 OAuth JWT basic none SAML LDAP OIDC SSO Kerberos")),
        (0, "auth_method=", pick("OAuth2 oauth2 OAuth1 SHA256 HTTP2 SAML2 basic password token")),
        (0, "token = ", pick("parser.nextToken() lexer.next() self.token args.token get_token(user) request.headers tokenizer.encode(text) next(tokens)")),
        (0, "password = ", pick("form.password input() self.password getpass.getpass() config.get(name) user.password")),
        (0, "note: ", plain),
        (0, "the password: ", plain),
        (0, "about the token: ", plain),
        (0, "name = ", plain),
        (0, 'title: "', phrase),
        (0, 'he said: "', phrase),
        (0, "author: ", F.initcap(plain)),
        (0, "at 12:", F.substring(digits, 1, 2)),
        (0, "port=", F.substring(digits, 1, 4)),
        (0, "max_tokens=", F.substring(digits, 1, 3)),
        (0, "http://host.test:", F.concat(F.substring(digits, 1, 4), F.lit("/"), plain)),
        (0, "watch?v=", F.substring(letters, 1, 11)),
        (0, "id: ", short),
        (0, "password = ", pick("None null True false str string ******** xxxxxxxx os.environ[DB_PASS] ${DB_PASSWORD} $PASSWORD getpass() <password>")),
        (0, 'password: "', pick("******** ${DB_PASSWORD} <your-password> your_password password string required")),
        (0, "DATABASE_URL=", pick("postgres mysql https redis")),
        (0, "version: ", F.concat_ws(".", F.substring(digits, 1, 1), F.substring(digits, 2, 1), F.substring(digits, 3, 2))),
        (0, "", pick("---------------- ____________________ internationalization state-of-the-art-models and/or/neither/nor counterrevolutionary")),
        (0, "", F.concat_ws("-", *[pick(PLAIN_WORDS, 8 * k) for k in range(4)])),
        (0, "new ", F.concat(*[F.initcap(pick(PLAIN_WORDS, 8 * k)) for k in range(4)])),
        (0, "", F.upper(F.concat(*[pick(PLAIN_WORDS, 8 * k) for k in range(4)]))),
        (0, "TITLE: ", F.upper(F.concat(*[pick(PLAIN_WORDS, 8 * k) for k in range(3)]))),
        (0, "call ", F.concat_ws("_", *[pick(PLAIN_WORDS, 8 * k) for k in range(4)])),
        (0, "in commit ", F.substring(hexes, 1, 40)),
        (0, "sha256:", hexes),
        (0, "request ", uuid),
        (0, "", digits),
        (0, "order number ", digits),
        (0, 'token = "', F.concat(F.lit("your-token-value-"), F.substring(digits, 1, 2))),
        (0, 'password = "', F.concat(F.lit("changeme"), F.substring(digits, 1, 1))),
        (0, 'secret = "', F.repeat(F.lit("x"), 12)),
        (0, 'name: "', F.lit("example_user_name")),
        (0, "/usr/lib/", F.concat(F.lit("python3/dist-packages/sample_module_"), F.substring(digits, 1, 2))),
        (0, "https://docs.test/", F.concat(F.lit("articles/20"), F.substring(digits, 1, 2), F.lit("/a-long-title-of-words"))),
        (0, "class ", F.concat(F.lit("DefaultWidgetFactoryBean"), F.substring(digits, 1, 1), F.lit("Configuration"))),
        (0, 'integrity="sha384-', base64),
    ]
    words = F.array(*[F.lit(w) for w in ("and then ", "it was ", "see ", "", "found in the log: ", "The. ", "of this ")])
    case = F.element_at(
        F.array(*[F.struct(F.lit(float(y)).alias("label"), F.lit(b).alias("lead"), v.alias("value"), F.lit((*a, " ")[0]).alias("after")) for y, b, v, *a in cases]),
        (F.col("id") % len(cases) + 1).cast("int"),
    )
    lead = F.concat(F.element_at(words, (F.col("id") % 7 + 1).cast("int")), F.col("case.lead"))
    return spark.range(rows).withColumn("case", case).select("case.label", "case.value", lead.alias("before"), "case.after")


def fit_secret_model(labelled: DataFrame) -> PipelineModel:
    """Fit the forest on findings with ``value``, ``before``, ``after`` and ``label`` (1: a secret)."""
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=30, maxDepth=7, subsamplingRate=0.8, seed=11
    )
    stages = [VectorAssembler(inputCols=list(finding_features()), outputCol="features"), forest]
    return Pipeline(stages=stages).fit(labelled.select("label", *[v.alias(k) for k, v in finding_features().items()]).coalesce(1))


def find_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id") -> DataFrame:
    """Every candidate with the forest's ``score`` and ``is_secret``.

    A NULL or empty text has none; repeated rows are scanned each on their own.
    """
    found = candidates(docs, key).select(F.col(key).alias("found_in"), "start", "value", *[v.alias(k) for k, v in finding_features().items()])
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("found_in").alias(key), "start", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def redact_secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced and ``n_chars`` brought up to date; other columns stay.

    Only texts with a secret are joined and changed; all other rows pass through.
    """
    secrets = find_secrets(docs, model).where("is_secret").groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set("value").alias("values"))
    text, values = docs["text"], secrets["values"]
    has_candidate = F.coalesce(text.rlike(CANDIDATE), F.lit(False))
    suspects = docs.where(has_candidate).join(secrets, docs["doc_id"].eqNullSafe(secrets["found_in"]), "left")
    parts = F.transform(
        text_parts(text), lambda part, at: F.when((at % 2 == 1) & F.array_contains(values, part), REDACTED).otherwise(part)
    )
    clean = {"text": F.when(values.isNull(), text).otherwise(F.array_join(parts, ""))}
    if "n_chars" in docs.columns:
        size = F.when(values.isNull(), docs["n_chars"]).otherwise(F.length(clean["text"]))
        clean["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    changed = suspects.select(*[clean.get(name, docs[name]).alias(name) for name in docs.columns])
    return docs.where(~has_candidate).unionByName(changed)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates of all documents with their verdict; the strings themselves only as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_secret_model(labelled_findings(spark)))
    return found.select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret"
    )
