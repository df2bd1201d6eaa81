"""Replace personal data by surrogates that look alike and stay apart.

E-mail addresses, telephone, card and social security numbers, IP addresses, secret keys and access
tokens, and names after a title are found by patterns; names without a title are not.  Each gets a surrogate from a keyed hash: digits for digits, letters of the same
case for letters, valid octets for IP addresses, and for persons a name of the same gender and script.
The same entity has the same surrogate in every text (coreference), and a person keeps the new surname
whether or not the given name is there.  Surrogates are checked over the whole corpus: where two
entities share one, or one is somebody's real data, a new one is drawn.  For persons this is done by
surname and by given name, and every form of a name is built from those.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import ensure_checkpoint_dir

FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|Госпожа"
MALE_TITLES = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин"
TITLES = rf"(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|Mx|Dr|Dra|Doctor|Prof|Professor|Доктор|Профессор)\.? )+"
PARTICLES = "(?:(?:van|von|vom|zu|der|den|de|del|della|di|da|dos|du|la|le|al|bin) )*"
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:[-'’]?\p{Lu}\p{Ll}+)*"
INITIALS = r"(?:\p{Lu}\. )*"
HEX = "[0-9A-Fa-f]{1,4}"
TOKEN_START = "gh[opsru]_|github_pat_|glpat-|hf_|sk-|sk_live_|sk_test_|xox[abprs]-|AKIA|ASIA|AIza|eyJ"

#: What counts as personal data, by kind.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "ipv6": rf"(?<![\w:.])(?=[0-9A-Fa-f]{{0,4}}:)(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}|::{HEX}(?::{HEX}){{0,6}}|(?:{HEX}:){{1,7}}:)(?![\w:])",
    "phone": r"(?<![\d+])\+?\d{0,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             r"|(?<![\w.+-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])|(?<![\w.+-])0\d(?:[ .-]\d{2}){4}(?![\w-])|(?<![\w.+-])0\d{2,4}[ /-]\d{6,8}(?![\w-])",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)|(?<![\w.-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\w-])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{40}|[0-9A-F]{40}|[0-9a-f]{64}|[0-9a-f]{32})(?![0-9A-Za-z])",
    "token": rf"(?<![\w-])(?:(?:{TOKEN_START})[\w-]{{16,}}+(?:\.[\w-]{{8,}}+)*"
             r"|(?=\w{32})(?=[A-Za-z_]*\d)(?=[a-z\d_]*[A-Z])(?=[A-Z\d_]*[a-z])\w{32,128}+(?![\w-]))",
    "person": rf"(?<![\p{{L}}\d_]){TITLES}{INITIALS}{PARTICLES}{NAME}(?: {INITIALS}{PARTICLES}{NAME})?(?!\p{{L}})",
}
#: Title, given names or initials, and surname of a person.
PERSON_PARTS = rf"^({TITLES})(.*?) ?({PARTICLES}\S+)$"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names by script and gender, and syllables that make surnames, for surrogates.
GIVEN = {
    ("latin", "f"): "Anna Clara Elena Emma Ida Julia Laura Lena Maria Nora Olivia Paula Rosa Sara Sofia Vera".split(),
    ("latin", "m"): "Adam Anton Bruno David Emil Felix Hugo Jonas Leo Lukas Marco Oscar Paul Simon Tomas Victor".split(),
    ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Иван Лев Михаил Олег Павел".split(),
}
SYLLABLES = {
    "latin": "bar bel cor dal den far gal har kel lan lor mar mel nor pel ral sel tam ver wil".split(),
    "cyrillic": "бар вел гор дал ден кал лан лор мар мел нор пет рал сел там вер".split(),
}


#: What stands before the parts of names where they are given surrogates of their own.
SURNAME, FEMALE, MALE = "surname ", "female ", "male "


def _pick(values: list[str], *seed: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64(*seed), F.lit(len(values))) + 1).cast("int"))


def _same_shape(entity: Column, key: str, attempt: Column) -> Column:
    """Each digit and each letter replaced by another of its sort, all other characters kept."""
    digits, lower, upper = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    at = lambda alphabet, i: F.substring(F.lit(alphabet), (F.pmod(F.xxhash64(F.lit(key), entity, attempt, i), F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))
    one = lambda c, i: F.when(c.rlike(r"\d"), at(digits, i)).when(c.rlike(r"\p{Lu}"), at(upper, i)).when(c.rlike(r"\p{L}"), at(lower, i)).otherwise(c)
    return F.array_join(F.transform(F.split(entity, ""), one), "")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The surrogate that the secret key and the number of earlier attempts give an entity or a part of a name.

    Names grow longer with each attempt, so there are always enough of them.
    """
    seed = F.lit(key)
    octet = lambda i: (F.pmod(F.xxhash64(seed, entity, attempt, F.lit(i)), F.lit(254)) + 1).cast("string")
    digest = F.sha2(F.concat_ws("|", seed, entity, attempt.cast("string")).cast("binary"), 256)
    hexes = F.substring(digest, F.lit(1), F.length(entity))

    def name(script: str) -> Column:
        letters = lambda n: F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), attempt + n), lambda i: _pick(SYLLABLES[script], seed, entity, attempt, i)), ""))
        given = lambda sex, end: F.when(attempt == 0, _pick(GIVEN[script, sex], seed, entity)).otherwise(F.concat(letters(1), F.lit(end)))
        ends = {"latin": "ao", "cyrillic": "ао"}[script]
        return (F.when(entity.startswith(SURNAME), F.concat(F.lit(SURNAME), letters(4)))
                .when(entity.startswith(FEMALE), F.concat(F.lit(FEMALE), given("f", ends[0])))
                .otherwise(F.concat(F.lit(MALE), given("m", ends[1]))))

    is_ = lambda kind: entity.rlike(f"^(?:{PATTERNS[kind]})$")
    token_start = F.regexp_extract(entity, f"^(?:{TOKEN_START})", 0)
    return (F.when(entity.rlike(f"^(?:{SURNAME}|{FEMALE}|{MALE})"), F.when(entity.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
            .when(is_("email"), F.concat(_same_shape(F.regexp_extract(entity, r"^(.*)\.", 1), key, attempt), F.regexp_extract(entity, r"\.[^.]*$", 0)))
            .when(is_("ip"), F.concat_ws(".", *map(octet, range(4))))
            .when(is_("ipv6"), F.regexp_replace(F.substring(digest, 1, 32), "(.{4})(?=.)", "$1:"))
            .when(is_("secret"), F.when(entity.rlike("[A-F]"), F.upper(hexes)).otherwise(hexes))
            .when(is_("token"), F.concat(token_start, _same_shape(F.substring(entity, F.length(token_start) + 1, F.length(entity)), key, attempt)))
            .otherwise(_same_shape(entity, key, attempt)))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for each distinct entity: no two share a surrogate and none is another's real data.

    A surname has one surrogate in all forms of a name, and so has a given name.
    """
    part = lambda n: F.regexp_extract("entity", PERSON_PARTS, n)
    titled = lambda titles: part(1).rlike(rf"(?:^| )(?:{titles})\.? ")
    female = titled(FEMALE_TITLES) | (~titled(MALE_TITLES) & part(2).rlike("[aа]$"))  # other titles: by the name's end
    split = entities.toDF("entity").distinct().withColumn("is_person", F.col("entity").rlike(f"^(?:{PATTERNS['person']})$"))
    persons = split.where("is_person").select("entity", part(1).alias("title"), F.concat(F.lit(SURNAME), part(3)).alias("surname"),
                                              F.when(part(2) != "", F.concat(F.when(female, FEMALE).otherwise(MALE), part(2))).alias("given"))
    parts = persons.select(F.explode(F.array_compact(F.array("surname", "given"))))
    drawn = _drawn_apart(split.where("not is_person").select("entity").union(parts), key)
    new = lambda name: drawn.select(F.col("entity").alias(name), F.expr("substring(surrogate, instr(surrogate, ' ') + 1)").alias(f"new_{name}"))
    named = persons.join(new("surname"), "surname").join(new("given"), "given", "left").select(
        "entity", F.concat("title", F.concat_ws(" ", "new_given", "new_surname")).alias("surrogate"))
    return drawn.where(~F.col("entity").rlike(f"^(?:{SURNAME}|{FEMALE}|{MALE})")).union(named)


def _drawn_apart(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) with new draws until all surrogates differ; only given names may be another's real one."""
    ensure_checkpoint_dir(entities.sparkSession)
    now = entities.toDF("entity").distinct().withColumn("attempt", F.lit(0))
    now = now.withColumn("surrogate", surrogate(F.col("entity"), key, F.col("attempt"))).checkpoint()
    while True:
        uses = now.select(F.col("surrogate").alias("taken"), F.col("entity").alias("by")).union(
            now.where(~F.col("entity").rlike(f"^(?:{FEMALE}|{MALE})")).select("entity", F.lit("")))  # real data come first, so no surrogate keeps their value
        clashes = uses.groupBy("taken").agg(F.count("*").alias("n"), F.min("by").alias("keeper")).where("n > 1").drop("n").checkpoint()
        if clashes.isEmpty():
            return now.select("entity", "surrogate")
        joined = now.join(clashes, now["surrogate"] == clashes["taken"], "left")
        again = F.col("taken").isNotNull() & (F.col("entity") != F.col("keeper"))
        now = joined.select("entity", (F.col("attempt") + again.cast("int")).alias("attempt"), "surrogate", again.alias("again")).select(
            "entity", "attempt", F.when(F.col("again"), surrogate(F.col("entity"), key, F.col("attempt"))).otherwise(F.col("surrogate")).alias("surrogate")).checkpoint()


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with every entity in the text replaced, and the number of replacements in ``count_col``.

    Texts without personal data, empty and NULL ones stay as they are.  Keep ``key`` secret: with it the
    surrogate of a guessed entity can be computed.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text_key = F.xxhash64(docs[id_col], docs[text_col])
    found = F.regexp_extract_all(docs[text_col], F.lit(ANY), F.lit(0))
    held = docs.select(text_key.alias("_key"), found.alias("entities")).where(F.size("entities") > 0).distinct().checkpoint()
    each = held.select("_key", F.explode(F.array_distinct("entities")).alias("entity"))
    named = distinct_surrogates(each.select("entity"), key)
    by_text = each.join(named, "entity").groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_names"))
    joined = docs.join(by_text, text_key == by_text["_key"], "left")
    text = F.col(text_col)
    names = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda e: F.element_at("_names", e))
    pieces = F.zip_with(F.split(text, ANY), names, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
    return joined.withColumn(count_col, F.when(F.col("_names").isNull(), 0).otherwise(F.size(names))).withColumn(
        text_col, F.when(F.col("_names").isNull(), text).otherwise(F.array_join(pieces, ""))).drop("_key", "_names")
