"""Regex patterns for the parts of a credential: identifiers, secrets and endpoints."""

from typing import NamedTuple

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialPattern(NamedTuple):
    """A detection rule for one kind of credential part.

    Patterns are Java regular expressions and must not match the empty string.

    Attributes:
        kind: the name under which matches are reported.
        role: ``IDENTIFIER``, ``SECRET`` or ``ENDPOINT``.
        pattern: the regex to search for. Matches are found left to right and don't overlap.
        lead: a prefix that must immediately precede the pattern. It is matched but not reported.
        check: a validation regex. Matches that don't contain it are dropped.
        strong: whether a match is reported even without a complementary part.
        completed_by: for a secret, the roles that combine with it to form a credential.
    """

    kind: str
    role: str
    pattern: str
    lead: str = ""
    check: str = ""
    strong: bool = False
    completed_by: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::\d{1,5})?"
_LOGIN = r"[^\s:/@]*+:[^\s/@]++"
# Rejects placeholder values, such as template variables, null literals and masked text.
_NOT_PLACEHOLDER = r"(?i)^(?![$<{%]|(?:null|none|nil|true|false|x+|\*+|\.+)\z)"

# High-confidence patterns: secret assignments, cloud access key ids and long hex strings.
STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}++",
        check=rf"^\w++{_ASSIGNMENT}{_VALUE}{{6}}",
        strong=True,
        completed_by=(IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}+", strong=True),
    CredentialPattern(
        "hex", SECRET, r"[0-9a-f]{24,}+", strong=True, completed_by=(IDENTIFIER,)
    ),
)

# Low-confidence patterns that are also common in harmless text. Random strings often appear next to
# harmless URLs, so they are only linked to identifiers.
WEAK_PATTERNS = (
    CredentialPattern(
        "secret_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
        check=r"^(?=.*[a-z])(?=.*[A-Z])",
        completed_by=(IDENTIFIER,),
    ),
    CredentialPattern(
        "uuid_key",
        SECRET,
        r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
        completed_by=(IDENTIFIER,),
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        r"""[^\s"',;]{3,}+""",
        lead=rf"(?i:p(?<![a-z]p)(?:ass(?:word|wd|phrase|code)?|wd|in)){_ASSIGNMENT}",
        check=_NOT_PLACEHOLDER,
        completed_by=(IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "url_login",
        SECRET,
        rf"{_LOGIN}(?=@)",
        lead="://",
        check=r":(?![$<{*])",
        completed_by=(ENDPOINT,),
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        r"[\w.@+-]{2,}+",
        lead=rf"(?i:(?<![a-z])(?:user_?(?:name|id)?|uid|login|(?:client|account|key)_?id)){_ASSIGNMENT}",
        check=_NOT_PLACEHOLDER,
    ),
    CredentialPattern("url_host", ENDPOINT, _HOST, lead=r"://(?:[^\s/@]*+@)?+"),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?![A-Za-z+]++://){_HOST}",
        lead=rf"(?i:(?<![a-z])(?:host(?:name)?|server|endpoint)){_ASSIGNMENT}",
        check=_NOT_PLACEHOLDER,
    ),
)

CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A scope ends at a blank line, a section header such as "[staging]", or a line of dashes.
SCOPE_DELIMITER = r"\n(?=[\x20\t]*+(?:\[[\w\x20.-]++\]|-{3,}+)?[\x20\t\r]*+\n)"
