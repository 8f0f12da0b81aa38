"""Java regular expressions for PII detection, and given names grouped by script and gender."""

import re
from collections.abc import Sequence

# Common given names, grouped by script and gender. A name's surrogate comes from the same group.
GIVEN_NAMES = (
    "Alice Barbara Carmen Catherine Claudia Elizabeth Emily Emma Fatima Isabel Jane Jennifer "
    "Jessica Julia Laura Linda Margaret Maria Mary Monika Olivia Patricia Priya Sarah Sophie "
    "Susan".split(),
    "Ahmed Andrew Carlos Charles Daniel David François George James Javier John Joseph Juan Klaus "
    "Matthew Michael Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William "
    "Wolfgang".split(),
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
)

TITLES = "Dr Frau Herr Miss Mme Mr Mrs Ms Prof Sr Sra".split()

# Suffixes that indicate the gender of a Russian, Polish or Greek surname.
GENDERED_ENDING = "(?:[ое]ва?|ина?|ский|ская|ski|ska|ova?|ος|ου|ης|η)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAMES = (
    r"(?i:(?:[a-z]{1,12}+_){0,3}(?:password|passwd|secret|token|api[_-]?key))"
)

# Matches the prefix before the value in `password = "..."`.
SECRET_LABEL = (
    _SECRET_NAMES
    + r"""["']?[ \t]{0,3}(?:=[ \t]{0,3}["']?|:[ \t]{0,3}(?:["']|(?=\S*\d)))"""
)

# PII kinds that can be identified by format alone, in order of precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "card": r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip_address": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "phone": r"(?:\+1[\s.-]{0,2})?(?:\(\d{3}\)\s{0,2}|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9]\d{0,2}[ .-]\d(?:[ .-]?\d){6,11}|\+[1-9]\d{9,14}",
    "access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}",
    "secret": SECRET_LABEL + r"[!#-&(-~]{5,}[A-Za-z0-9]",
}

SURNAME = r"\p{Lu}(?:\p{L}{0,30}['-]\p{L})?\p{L}{0,30}\p{Ll}"


def build_mention_pattern(given_names: Sequence[Sequence[str]]) -> tuple[str, str]:
    """Return the prefix and suffix of a regex that matches any PII mention.

    Extra capitalized names can be inserted between them as alternatives. A surname is a capitalized
    word after a title or a given name. The lookaheads make the regex fail fast on ordinary words.
    """
    given_pattern = (
        "|".join(re.escape(name) for group in given_names for name in group) or "(?!)"
    )
    after_given_name = (
        rf"(?<=\p{{L}} )(?<=(?<!\p{{L}})(?=\p{{Lu}})(?:{given_pattern}) )"
    )
    after_title = rf"(?<=(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? )"
    numeric_pattern = "|".join(
        PII_PATTERNS[kind] for kind in ("card", "ssn", "ip_address", "phone")
    )
    alternatives = [
        PII_PATTERNS["email"],
        rf"(?=[\d+(])(?:{numeric_pattern})",
        rf"(?=[Ag])(?:{PII_PATTERNS['access_key']})",
        rf"""(?=[\w-]{{5,60}}+["' \t]{{0,4}}+[=:]){PII_PATTERNS['secret']}""",
        rf"(?=\p{{Lu}})(?:(?:{after_given_name}|{after_title}){SURNAME}|{given_pattern}",
    ]
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(alternatives)}", r"))(?![\p{L}\p{N}_])"
