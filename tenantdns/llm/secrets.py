"""Find passwords, tokens and keys in texts, and mask them.

Long runs of letters and digits are candidates, several in a word too, and so are short
ones that are given to a name such as ``password=``, told in a sentence ("my password is ...") or stand in an address
or a login. A random forest
tells secrets from checksums, identifiers, paths and the like by the candidate's length, its
changes between kinds of characters, how much of it dictionary words cover, whether it looks like a path or a
name, and the words beside it. Candidates, features and the forest all run as DataFrame work.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantdns.llm.common import free_name, let, stored, words

LEAST_LENGTH = 16
SECRET_WORDS = "pass|pwd|secret|token|key|auth|bearer|credential|(?:^| )(?:-u|--user) "
DIGEST_WORDS = "sha|md5|commit|checksum|digest|hash|uuid|guid|revision|version|isbn|etag|integrity|;base64,"
RUN = r"[A-Za-z0-9+/_\-.~]"
#: What a secret is given to: a name, its quotes and a sign.
GIVEN = (r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:\b|[_\-]|api|access|private)key|auth|bearer|credentials?)"
         r"[\"'\\]{0,2}[:=]")
#: Candidates in a word: what follows such a name, the password in an address, any long run.
VALUE = rf"(?<={GIVEN}[\"'\\]{{0,2}}){RUN}{{3,}}[A-Za-z0-9+/_\-~]|(?<=://[^:/@]{{0,64}}:)[^:/@]{{4,}}(?=@)|{RUN}{{16,}}"
#: The same for a word that follows such a name as a word of its own.
NEXT_VALUE = rf"(?<=^[\"'(]{{0,2}}){RUN}{{3,}}[A-Za-z0-9+/_\-~]|{VALUE}"
#: The word before a password told in a sentence, alone or before "is".
TOLD = r"(?i)^[\"'(]?(?:pass(?:word|wd|phrase|code)|pwd)$"
#: The option before a login, and the user and password after it.
LOGIN_OPTION, LOGIN = r"^(?:-u|--user)$", r"^([^:/@]+:)([^:/@]{4,})$"
#: Words that make up names of files, hosts and identifiers.
DICTIONARY = ("about account action address admin amazon article batch book build cache category channel city class client "
              "color column common company config content count country customer data date default demo device dev "
              "document domain download email error event example field file filter final folder function github group "
              "guide home host html http image index info invoice item job json language lib license line list local "
              "main manager member message model module month name network news node number object option order page "
              "parent path payment person phone photo post price primary product profile project public python query "
              "record region release report request response result role sample schedule script section server service "
              "session size sort source state static status store string system table tag task team test text time "
              "title topic type update user value version video view web week work world www year").split()
FEATURES = ("length", "changes", "letter_digit_changes", "capitals", "digits", "covered", "path", "secret_word", "digest_word")


def candidates(text: Column) -> Column:
    """An array of ``word, before, value, after``: runs that may be secrets, by number of their word, and what stands beside them."""
    def announced(w: Column, x: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(w, i - 1))
        told = before.rlike(TOLD) | (before.rlike("^(?i:is|was):?$") & F.when(i > 1, F.get(w, i - 2)).rlike(TOLD))
        return x.rlike("[0-9]") & F.coalesce(before.rlike(rf"{GIVEN}$|^(?i:bearer)$") | told, F.lit(False))

    def login(w: Column, x: Column, i: Column) -> Column:
        return x.rlike(LOGIN) & F.coalesce(F.when(i > 0, F.get(w, i - 1)).rlike(LOGIN_OPTION), F.lit(False))

    def likely(w: Column, x: Column, i: Column) -> Column:
        long = (F.length(x) >= LEAST_LENGTH) & x.rlike(f"{RUN}{{16}}")
        return long | login(w, x, i) | (x.rlike("[:=]") & x.rlike(rf"{GIVEN}[\"'\\]{{0,2}}{RUN}|://[^/@]*:[^/@]+@")) | announced(w, x, i)

    def found(w: Column, x: Column, i: Column) -> Column:
        def parts(n: int) -> Column:
            return F.when(login(w, x, i), F.regexp_extract_all(x, F.lit(LOGIN), F.lit(n))) \
                .when(announced(w, x, i), F.regexp_extract_all(x, F.lit(f"(.*?)({NEXT_VALUE})"), F.lit(n))) \
                .otherwise(F.regexp_extract_all(x, F.lit(f"(.*?)({VALUE})"), F.lit(n)))

        each = let(parts(1), lambda leads: F.transform(parts(2), lambda value, k: F.struct(
            i.alias("word"),
            # Words before this one say nothing about its second candidate.
            F.concat_ws(" ", F.when((k == 0) & (i > 1), F.get(w, i - 2)), F.when((k == 0) & (i > 0), F.get(w, i - 1)), F.get(leads, k)).alias("before"),
            value.alias("value"), F.coalesce(F.get(w, i + 1), F.lit("")).alias("after"))))
        return F.filter(each, lambda s: s["value"].rlike("[0-9]") | s["before"].rlike(rf"(?:{GIVEN}|://[^:/@]*:)[\"'\\ ]{{0,2}}$"))

    return let(words(text), lambda w: F.flatten(F.filter(
        F.transform(w, lambda x, i: F.when(likely(w, x, i), found(w, x, i))), lambda s: s.isNotNull())))


def with_features(found: DataFrame) -> DataFrame:
    """``before, value, after`` with the forest's features."""
    value, length = F.col("value"), F.length("value")
    beside = F.lower(F.concat_ws(" ", "before", "after"))

    def changes(*kinds: tuple[str, str]) -> Column:
        return F.regexp_count(value, F.lit("|".join(f"(?<=[{a}])(?=[{b}])" for a, b in kinds))) / length

    rest = F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return found.withColumns({
        "length": length.cast("double"),
        "changes": changes(("a-z", "A-Z"), ("A-Z", "a-z")),
        "letter_digit_changes": changes(("A-Za-z", "0-9"), ("0-9", "A-Za-z")),
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / length,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "covered": 1 - F.length(rest) / length,
        "path": F.regexp_count(F.concat("before", "value"), F.lit(r"[/\\]|\.[A-Za-z]|://|[a-z][\-_][a-z]")).cast("double"),
        "secret_word": beside.rlike(SECRET_WORDS).cast("double"),
        "digest_word": beside.rlike(DIGEST_WORDS).cast("double")})


def labelled_findings(spark: SparkSession, rows: int = 3200) -> DataFrame:
    """``before, value, after, secret``: made-up findings of common forms, half of them secrets, to train on.

    Pass your own reviewed findings to ``train`` where you have them.
    """
    hexes = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=]", "")
    capitals = F.upper(F.regexp_replace(F.base64(F.unhex(hexes)), "[+/=018]", "7"))
    size = (F.lit(18) + F.pmod(F.xxhash64("id"), F.lit(23))).cast("int")
    term = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id"), F.lit(len(DICTIONARY))) + 1).cast("int"))
    other = F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(len(DICTIONARY))) + 1).cast("int"))
    number = F.pmod(F.xxhash64("id"), F.lit(10**12)).cast("string")
    forms = [
        ("the last password=", F.substring(hexes, F.lit(1), size), 1), ("use token = \"", F.substring(hexes, 1, 40), 1),
        ("of the ", F.concat(F.lit("AKIA"), F.substring(capitals, 1, 16)), 1), ("set api_key: ", F.substring(mixed, F.lit(1), size), 1),
        ("for the ", F.substring(mixed, 1, 40), 1), ("Authorization: Bearer ", F.concat_ws(".", F.substring(mixed, 1, 20), mixed), 1),
        ("file sha256: ", hexes, 0), ("in commit ", F.substring(hexes, 1, 40), 0),
        ("uuid ", F.concat_ws("-", *[F.substring(hexes, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), 0),
        ("see https://", F.concat(term, F.lit(".example.com/"), other, F.lit("/"), number), 0),
        ("open ", F.concat(F.lit("/usr/"), term, F.lit("/"), other, F.lit("-"), number, F.lit(".txt")), 0),
        ("the ", F.concat(F.initcap(term), F.initcap(other), F.lit("Manager"), F.substring(number, 1, 3)), 0),
        ("call ", F.concat(F.lit("00"), number, number), 0), ("a ", F.concat_ws("-", term, other, F.lit("release"), F.substring(number, 1, 4)), 0),
        ("with password=", F.concat(term, F.substring(number, 1, 1), F.substring(hexes, 1, 5), F.substring(number, 2, 1)), 1),
        ("is pwd=", F.substring(mixed, F.lit(1), (size / 3).cast("int")), 1),
        ("and token=", F.translate(F.substring(mixed, F.lit(1), size), "0123456789", "qwxzkjvyhp"), 1),
        ("url postgres://app:", F.translate(F.substring(hexes, F.lit(1), (size / 2).cast("int")), "0123456789", "qwxzkjvyhp"), 1),
        ("sort key=", term, 0), ("the token: ", F.concat(term, F.lit("_"), other), 0),
        ("number ", F.substring(F.concat(number, number, number), 1, 16), 0),
        ("the key: remember ", F.substring(F.concat(number, number, number), 1, 16), 0),
        ("my password is ", F.concat(term, F.substring(number, 1, 3)), 1), ("curl -u admin:", F.concat(other, F.substring(hexes, 1, 5)), 1),
        ("sort key=", F.concat(term, F.lit("_"), other, F.substring(number, 1, 1)), 0),
        ("the key=", F.concat(term, F.lit("_id"), F.substring(number, 1, 1)), 0),
        ("is src=data:image/png;base64,", F.repeat(mixed, 2), 0), ("the integrity=", F.concat(F.lit("sha384-"), mixed), 0)]
    # Secrets come round more often than the other forms, so both make half.
    turns = [*range(len(forms)), 0, 2, 4]
    form = F.element_at(F.array(*map(F.lit, turns)), (F.col("id") % len(turns) + 1).cast("int"))
    made = F.element_at(F.array(*[F.struct(F.lit(b).alias("before"), v.alias("value"), F.lit("and").alias("after"),
                                           F.lit(float(s)).alias("secret")) for b, v, s in forms]), form + 1)
    return spark.range(rows, numPartitions=2).select(made.alias("f")).select("f.*")


def train(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 11) -> PipelineModel:
    """A forest trained on ``before, value, after, secret``; hand it a bounded number of reviewed findings."""
    forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(stored(with_features(stored(findings, "findings")), "finding-features"))


def _scored(found: DataFrame, model: PipelineModel, least_score: float) -> DataFrame:
    return model.transform(with_features(found)).withColumn("score", F.element_at(vector_to_array("probability"), 2)) \
        .where(F.col("score") >= least_score)


def find_secrets(documents: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text",
                 least_score: float = 0.5) -> DataFrame:
    """``key, word, secret, score``: every secret, with the number of the word that holds it, counted from 0.

    Null and empty texts hold none; repeated rows report theirs each.
    """
    # Spark guards a plain explode with a filter on the same array, and would search every text again for it.
    found = documents.select(F.col(key).alias("key"), F.explode_outer(candidates(F.col(text))).alias("c")) \
        .where("c IS NOT NULL").select("key", "c.*")
    return _scored(found, model, least_score).select(F.col("key").alias(key), "word", F.col("value").alias("secret"), "score")


def mask_secrets(documents: DataFrame, model: PipelineModel, text: str = "text", least_score: float = 0.5,
                 mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mask``; all rows and columns stay.

    The candidates of each document are written to the shared folder with it, and only the
    few documents that have any are joined with their findings.
    """
    row, found, of, held = (free_name(documents, name) for name in ("row_", "found_", "of_row_", "secrets_"))
    marked = stored(documents.withColumn(found, candidates(F.col(text))).withColumn(row, F.monotonically_increasing_id()), "secret-candidates")
    suspect = marked.where(F.size(found) > 0)
    secrets = _scored(suspect.select(F.col(row).alias("row"), F.explode(found).alias("c")).select("row", "c.*"), model, least_score) \
        .groupBy(F.col("row").alias(of)).agg(F.collect_set(F.struct("word", "value")).alias(held))

    def hide(within: Column, found: Column) -> Column:
        # Longer secrets first, as one may hold another.
        ordered = F.array_sort(F.transform(found, lambda s: s["value"]), lambda a, b: F.length(b) - F.length(a))
        return F.aggregate(ordered, within, lambda t, s: F.replace(t, s, F.lit(mask)))

    # A short secret may be a common word elsewhere, so it goes only from the word that holds it.
    short = F.filter(held, lambda s: F.length(s["value"]) < LEAST_LENGTH)
    long = F.filter(held, lambda s: F.length(s["value"]) >= LEAST_LENGTH)
    blank_first = F.col(text).rlike(r"^[ \t-\r]").cast("int")
    by_word = F.array_join(F.transform(F.split(text, r"(?<=[ \t-\r])(?=[^ \t-\r])"), lambda x, i: hide(
        x, F.filter(short, lambda s: s["word"] == i - blank_first))), "")
    masked = suspect.join(secrets, suspect[row] == secrets[of], "left").withColumn(text, F.when(
        F.col(held).isNotNull(), hide(F.when(F.size(short) > 0, by_word).otherwise(F.col(text)), long)).otherwise(F.col(text)))
    return marked.where(F.size(found) == 0).select(*documents.columns).unionByName(masked.select(*documents.columns))
