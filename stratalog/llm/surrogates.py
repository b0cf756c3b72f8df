"""Replace personal data by keyed surrogates of the same type, gender, script and format. No Python runs on executors.

A mention is reduced to an entity: a name or address in lower case, a number without its punctuation. Every entity
gets one surrogate for the whole corpus, which is then written in the case and layout of each mention. Proposals are
drawn from a keyed hash. One that equals any real entity or another surrogate of its kind is drawn again.
Names are settled first, so that an e-mail address can spell the surrogates of the names in it.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.functions.rows import union_by_name
from stratalog.llm.corpus import DOC_KEY, key_columns, with_findings
from stratalog.llm.scratch import ScratchSpace, Stored, store

# Common given names that are not also ordinary words, by script and gender. A name is replaced within its list.
GIVEN_NAMES = {
    "Latin, female": """Alice Anna Barbara Camille Carmen Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer
        Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
    "Latin, male": """Ahmed Andreas Antonio Carlos Charles Daniel David George Hans Jacques James Javier John José
        Joseph Juan Klaus Luis Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas
        William""".split(),
    "Cyrillic, female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Cyrillic, male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    "Greek, female": "Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    "Greek, male": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    "Arabic, female": "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    "Arabic, male": "إبراهيم إسماعيل عثمان محمد مصطفى يوسف".split(),
    "Hebrew, female": "אביגיל אסתר יוכבד רבקה רחל".split(),
    "Hebrew, male": "אברהם אליהו בנימין יהונתן שמואל".split(),
}

# Honorifics that precede a name.
_TITLES = ("Dr", "Frau", "Herr", "Miss", "Mme", "Mr", "Mrs", "Ms", "Prof", "Sr", "Sra")

# Street types, by their position in an address: "12 Mill Road", "12 rue Hugo", "Calle Mayor 12" and "Mühlweg 12".
_STREET_TYPE_LAST = "(?:Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street)"
_STREET_TYPE_SECOND = (
    "(?:allée|avenue|boulevard|impasse|quai|rue)(?: de la| des| de| du)?"
)
_STREET_TYPE_FIRST = "(?:Avenida|Calle|Paseo|Piazza|Plaza)(?: de la| del| de)?"
_STREET_SUFFIX = "(?:allee|gasse|platz|strasse|straße|weg)"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    20: "AT EE LT LU",
    21: "CH HR LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "TR",
    27: "FR GR IT",
    28: "HU PL",
}

# Surname suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDING = (
    "(?<=..)(?:dóttir|ová|ska|ski|son|ева?|ина?|ова?|ская|ский|ας|ης|ος|ου)$"
)

# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouàáâäèéêëìíîïòóôöùúûü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלסעקרשת",
    r"\p{IsHan}": "山川文明林森海清田石花青",
    r"\p{IsHiragana}": "あいうえおかきくさしたなまみ",
    r"\p{IsKatakana}": "アイウエオカキクサシタナマミ",
    r"\p{IsHangul}": "가나다라마바사아자하",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवस",
    r"\p{IsThai}": "กงจชดตนบปมรลวส",
    r"\p{IsArmenian}": "աբգդեիլկմնոսվտր",
    r"\p{IsGeorgian}": "აბგდევიკლმნორსტ",
    r"\p{L}": "bcdfghjklmnprstvwz",
}


class _MentionPattern(NamedTuple):
    """Regexes for the parts of a mention. Only the body is replaced."""

    head: str
    body: str
    tail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?"
_STREET_NAME = f"(?: {_CAPITALISED}){{1,3}}"
_HOUSE = r"[1-9]\d{0,4}+(?![ .-]?\d)"
_STREET_ADDRESS = (
    f"(?:{_HOUSE}(?:{_STREET_NAME} {_STREET_TYPE_LAST}|,? {_STREET_TYPE_SECOND}{_STREET_NAME})"
    rf"|(?=\p{{Lu}})(?:{_STREET_TYPE_FIRST}{_STREET_NAME},?|{_CAPITALISED}(?<={_STREET_SUFFIX})) {_HOUSE})"
)
_MENTION_PATTERNS = {
    "email": _MentionPattern(
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        r"\p{L}{2,24}",
    ),
    "access_key": _MentionPattern("(?:AKIA|gh[pos]_|sk-)", "[A-Za-z0-9]{16,}+"),
    "secret": _MentionPattern(
        r"""(?i:api_?key|passw(?:or)?d|secret|token)["']? {0,3}[=:] {0,3}["']?""",
        r"(?=[\w+/-]*\d)[\w+/-]{8,}+",
    ),
    "ip_address": _MentionPattern("", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "ipv6_address": _MentionPattern(
        rf"(?:[23][0-9A-Fa-f]|[Ff][C-Ec-e])[0-9A-Fa-f]{{2}}(?=(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}::{_HEXTET})::?",
        rf"{_HEXTET}(?:::?{_HEXTET}){{0,6}}+",
    ),
    "bank_account": _MentionPattern("", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})"),
    "street_address": _MentionPattern("", _STREET_ADDRESS),
    "card": _MentionPattern(
        "", r"(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})"
    ),
    "social_security": _MentionPattern("", r"\d{3}-\d\d-\d{4}"),
    "phone": _MentionPattern(
        r"(?:\+\d{1,3}[ .-]|\+\d)?",
        r"(?:(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ .-]?)\d(?:[ .-]?\d){7,11})",
    ),
}
_NUMERIC_KINDS = ("bank_account", "card", "social_security", "phone")
_CASE_INSENSITIVE_KINDS = (
    "email",
    "given_name",
    "ipv6_address",
    "street_address",
    "surname",
)
_OPENS = r"(?<![\p{L}\p{N}])"
_CLOSES = r"(?![\p{L}\p{N}])"
# A name starts with an uppercase letter, or with a letter from a caseless script.
_INITIAL_LOOKAHEAD = r"(?=[\p{Lu}\p{Lo}])"
_STREET_WORD = rf"(?i){_OPENS}(?:{_STREET_TYPE_FIRST}|{_STREET_TYPE_SECOND}|{_STREET_TYPE_LAST}){_CLOSES}|{_STREET_SUFFIX}(?= \d)"

# After this many collisions, an entity's format is considered exhausted and its surrogate may be longer.
_ATTEMPTS_PER_LENGTH = 6


def replace_personal_data(
    docs: DataFrame, key: str, given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in `text` and add `replacements`: the `kind` and `surrogate` of each mention, in order.

    Detects email, IP and street addresses, bank account, card, phone and social security numbers, keys, passwords and
    names. A surname is detected as a capitalized word after a listed given name or a title, and is then replaced
    throughout that document. The mapping from entities to surrogates is one-to-one.
    Given names are permuted within their list, and names inside an email address get the same surrogates as elsewhere.
    Surrogate account and card numbers have valid check digits.
    A digest of `key` appears in query plans, so treat the plans as being as sensitive as the key.

    Null texts stay null, and texts without a mention are unchanged. Duplicate rows get identical results, and ids,
    including null ones, do not affect the output. Texts are never truncated.
    Other columns pass through regardless of their names, and an empty corpus returns no rows.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    given_name_map = _build_name_permutation(given_names, secret)
    given_name_regex = (
        "(?:" + "|".join(re.escape(name) for name in chain(*given_names.values())) + ")"
    )
    pattern = _pattern(given_name_regex)
    with ScratchSpace(docs.sparkSession, "surrogates") as scratch:
        matches = F.posexplode(F.regexp_extract_all("text", pattern, 0)).alias(
            "place", "mention"
        )
        mentions = scratch.write(docs.select(*key_columns(), matches)).rows
        parsed_mentions = scratch.write(
            _parse_mentions(mentions.select("mention").distinct(), given_name_regex)
        ).rows
        entities = (
            parsed_mentions.where("kind != 'given_name'")
            .select("kind", "value")
            .distinct()
        )
        assigned = _build_surrogates(
            scratch, entities, given_name_map, secret
        ).join_from(parsed_mentions, ["kind", "value"], "left")
        formatted = _format_surrogate(
            F.coalesce("surrogate", F.try_element_at(given_name_map, "value"))
        )
        replacements = scratch.write(
            assigned.select("mention", F.struct("kind", formatted).alias("replacement"))
        )
        ordered_replacements = F.sort_array(
            F.collect_set(F.struct("place", "replacement"))
        )["replacement"].alias("replacements")
        replaced = replacements.join_from(mentions, ["mention"], spread_by=DOC_KEY)
        findings = store(
            replaced.groupBy(*DOC_KEY).agg(ordered_replacements), "replacements"
        )
    joined, findings_col = with_findings(docs, findings)
    doc_replacements = F.col(findings_col)["replacements"]
    text = F.when(doc_replacements.isNull(), F.col("text")).otherwise(
        _interleave(F.split("text", pattern), doc_replacements["surrogate"])
    )
    return joined.withColumns(
        {"text": text, "replacements": F.coalesce(doc_replacements, F.array())}
    ).drop(findings_col)


def _build_name_permutation(
    given_names: Mapping[str, Sequence[str]], secret: str
) -> Column:
    """Map each name to the next in its list in keyed-hash order, so the mapping is one-to-one with no fixed points."""
    successors = {}
    for names in given_names.values():
        shuffled = sorted(
            set(map(str.lower, names)),
            key=lambda name: hashlib.sha256((secret + name).encode()).digest(),
        )
        if len(shuffled) < 2 or successors.keys() & shuffled:
            raise ValueError(
                "every list needs two names or more, and no name may be in two lists"
            )
        successors.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return F.create_map(*map(F.lit, chain(*successors.items())))


def _pattern(given_name_regex: str) -> Column:
    """Build a per-document regex that matches all mentions, including the surnames detected in that document."""
    name_prefix = rf"(?:(?:{'|'.join(_TITLES)})\.? |{given_name_regex} )"
    surname_regex = rf"(?=\p{{Lu}}){_OPENS}{name_prefix}{{1,4}}+({_CAPITALISED}(?: {_CAPITALISED})?)"
    surnames = F.array_join(
        F.array_distinct(F.regexp_extract_all("text", F.lit(surname_regex), 1)), " "
    )
    # Sort descending so that a compound surname matches before its own prefix does.
    alternatives = F.array_join(
        F.sort_array(F.array_remove(F.split(surnames, " "), ""), asc=False), "|"
    )
    static_regex = "|".join("".join(pattern) for pattern in _MENTION_PATTERNS.values())
    return F.concat(
        F.lit(rf"{_OPENS}(?:{static_regex}|{_INITIAL_LOOKAHEAD}(?:{given_name_regex}|"),
        alternatives,
        F.lit(f")){_CLOSES}"),
    )


def _parse_mentions(mentions: DataFrame, given_name_regex: str) -> DataFrame:
    """Add each mention's `kind`, its `head`, `body` and `tail`, and its normalized entity `value`."""
    branches = []
    for kind, pattern in (
        _MENTION_PATTERNS
        | {
            "given_name": _MentionPattern("", given_name_regex),
            "surname": _MentionPattern("", ".+"),
        }
    ).items():
        anchored_regex = "^({})({})({})$".format(*pattern)
        parts = (
            F.regexp_extract("mention", anchored_regex, group).alias(part)
            for group, part in enumerate(pattern._fields, 1)
        )
        branches.append(
            F.when(
                F.col("mention").rlike(anchored_regex),
                F.struct(F.lit(kind).alias("kind"), *parts),
            )
        )
    kind = F.col("kind")
    value = (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace("body", r"[^A-Z\d]", ""))
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower("body"))
        .otherwise(F.col("body"))
    )
    return mentions.select(
        "mention", F.inline(F.array(F.coalesce(*branches)))
    ).withColumn("value", value)


def _build_surrogates(
    scratch: ScratchSpace, entities: DataFrame, given_name_map: Column, secret: str
) -> Stored:
    """Assign surrogates to surnames, then to the rest. `names` maps the names in each email to their surrogates."""
    null_names = F.lit(None).cast("map<string, string>")
    surnames = _assign_unique_surrogates(
        scratch,
        entities.where("kind = 'surname'").withColumn("names", null_names),
        secret,
    )
    email_words = entities.where("kind = 'email'").withColumn(
        "word", F.explode(F.array_distinct(_split_letter_runs(F.col("value"))))
    )
    surname_lookup = surnames.select(F.col("value").alias("word"), "surrogate")
    name_entry = F.struct(
        "word",
        F.coalesce(F.try_element_at(given_name_map, "word"), "surrogate").alias(
            "surrogate"
        ),
    )
    matched_words = surname_lookup.join_from(
        email_words, ["word"], "left", spread_by=["value"]
    ).where(name_entry["surrogate"].isNotNull())
    email_names = matched_words.groupBy("kind", "value").agg(
        F.map_from_entries(F.collect_list(name_entry)).alias("names")
    )
    non_surnames = _assign_unique_surrogates(
        scratch,
        entities.where("kind != 'surname'").join(
            email_names, ["kind", "value"], "left"
        ),
        secret,
    )
    return Stored.union([surnames, non_surnames])


def _assign_unique_surrogates(
    scratch: ScratchSpace, entities: DataFrame, secret: str
) -> Stored:
    """Assign a unique `surrogate` to each `kind` and `value`. Ties for an unused candidate go to the smallest value."""
    pending = scratch.write(entities)
    if not pending.count:
        return pending.select("kind", "value", F.col("value").alias("surrogate"))
    real_values = pending.rows.selectExpr("kind", "value AS surrogate")
    assignments = []
    is_hexadecimal = F.col("kind").isin("ipv6_address", "secret") & F.col(
        "value"
    ).rlike("(?i)^[0-9a-f:]+$")
    for attempt in count():
        seed = F.sha2(
            F.concat_ws(":", F.lit(secret), F.lit(attempt), "kind", "value"), 256
        )
        candidate = _generate_candidate(attempt // _ATTEMPTS_PER_LENGTH).alias(
            "surrogate"
        )
        seeded = pending.rows.withColumns(
            {"seed": seed, "is_hexadecimal": is_hexadecimal}
        )
        candidates = seeded.groupBy("kind", candidate).agg(
            F.min("value").alias("value")
        )
        reserved = union_by_name(
            real_values, *(previous.rows.drop("value") for previous in assignments)
        )
        accepted = scratch.write(
            candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        )
        assignments.append(accepted)
        if accepted.count == pending.count:
            return Stored.union(assignments)
        pending = scratch.write(
            pending.rows.join(accepted.rows, ["kind", "value"], "left_anti")
        )


def _seeded_index(position: Column, n_choices: Column | int) -> Column:
    return (
        F.conv(
            F.sha2(F.concat_ws(":", "seed", position), 256).substr(1, 12), 16, 10
        ).cast("long")
        % n_choices
    )


def _generate_candidate(n_extra: int) -> Column:
    """Generate a candidate surrogate in the entity's format, lengthened by `n_extra` characters."""
    kind, value = F.col("kind"), F.col("value")
    prefix_length = F.when(kind.isin(*_NUMERIC_KINDS), 1).otherwise(0)
    suffix = F.when(
        kind == "surname", F.regexp_extract(value, _GENDERED_ENDING, 0)
    ).otherwise("")
    middle = value.substr(
        prefix_length + 1, F.length(value) - prefix_length - F.length(suffix)
    )
    padded = F.concat(F.repeat(value.substr(1, 1), n_extra), middle)
    scrambled = F.concat(F.left(value, prefix_length), _scramble_text(padded), suffix)

    def replace_email_part(old: Column, new: Column) -> Column:
        # An email made up only of names has a single candidate, so stop reusing name surrogates if it keeps colliding.
        return new if n_extra else F.coalesce(F.try_element_at("names", old), new)

    def generate_octet(old: Column, position: Column) -> Column:
        low = F.lit(1) if n_extra else F.element_at(F.lit([1, 10, 100]), F.length(old))
        high = F.lit(224) if n_extra else F.least(low * 10, F.lit(224))
        return (low + _seeded_index(position, high - low)).cast("string")

    ip_address = F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")
    iban = _build_iban(
        F.left(value, F.lit(2)), _scramble_text(F.substr(value, F.lit(5)))
    )
    street_words = F.regexp_extract_all(padded, F.lit(_STREET_WORD), 0)
    street = _interleave(
        F.transform(F.split(padded, _STREET_WORD), _scramble_text), street_words
    )
    return (
        F.when(kind == "ip_address", ip_address)
        .when(
            kind == "email",
            F.array_join(
                F.zip_with(
                    _split_letter_runs(value),
                    _split_letter_runs(scrambled),
                    replace_email_part,
                ),
                "",
            ),
        )
        .when(kind == "bank_account", iban)
        .when(kind == "card", _with_luhn_digit(scrambled))
        .when(kind == "street_address", F.regexp_replace(street, r"(?<!\d)0", "1"))
        .otherwise(scrambled)
    )


def _scramble_text(text: Column) -> Column:
    def substitute(old: Column, position: Column) -> Column:
        branches = (
            F.when(F.lower(old).rlike(char_class), letters)
            for char_class, letters in _ALPHABETS.items()
        )
        alphabet = F.coalesce(
            F.when(F.col("is_hexadecimal") & old.rlike(r"\p{L}"), "abcdef"), *branches
        )
        return F.coalesce(
            _match_case(
                old,
                F.substring(
                    alphabet, _seeded_index(position, F.length(alphabet)) + 1, 1
                ),
            ),
            old,
        )

    return F.array_join(F.transform(F.split(text, ""), substitute), "")


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit with the Luhn check digit of the preceding digits."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = F.regexp_replace(number, ".$", "")
    terms = F.transform(F.split(F.reverse(payload), ""), weight_digit)
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and a national account number. The checksum maps letters to 10 through 35."""

    def accumulate_mod97(remainder: Column, term: Column) -> Column:
        return (remainder * F.when(term < 10, 10).otherwise(100) + term) % 97

    characters = F.split(F.concat(account, country, F.lit("00")), "")
    terms = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.format_string(
        "%s%02d%s",
        country,
        98 - F.aggregate(terms, F.lit(0), accumulate_mod97),
        account,
    )


def _match_case(old: Column, new: Column) -> Column:
    return F.when(old != F.lower(old), F.upper(new)).otherwise(new)


def _split_letter_runs(text: Column) -> Column:
    """Split the text into alternating runs of letters and non-letters."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)


def _match_run_case(old: Column, new: Column) -> Column:
    """Apply the casing of the letter run `old` to `new`. The two may differ in length."""
    cased_by_position = F.array_join(
        F.zip_with(F.split(old, ""), F.split(new, ""), _match_case), ""
    )
    return F.when(old.rlike(r"^\p{Lu}{2,}$"), F.upper(new)).otherwise(
        F.coalesce(cased_by_position, new)
    )


def _interleave(segments: Column, insertions: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments,
            insertions,
            lambda segment, insertion: F.concat_ws("", segment, insertion),
        ),
        "",
    )


def _format_surrogate(surrogate: Column) -> Column:
    """Format the surrogate with the head, tail, case and punctuation of the original mention."""
    kind = F.col("kind")
    body = (
        F.when(
            kind.isin(*_NUMERIC_KINDS),
            _interleave(F.split("body", r"[A-Z\d]"), F.split(surrogate, "")),
        )
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS),
            F.array_join(
                F.zip_with(
                    _split_letter_runs(F.col("body")),
                    _split_letter_runs(surrogate),
                    _match_run_case,
                ),
                "",
            ),
        )
        .otherwise(surrogate)
    )
    return F.concat("head", body, "tail").alias("surrogate")
