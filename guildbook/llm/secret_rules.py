"""Secret detection rules."""

from __future__ import annotations

import hashlib
import json
from typing import NamedTuple


class Rule(NamedTuple):
    """A Java regular expression whose leftmost, non-overlapping matches contain secrets.

    ``group`` is the capture group containing the secret (0 for the whole match). It must extend to
    the end of the match, so use a lookahead for trailing context. Matches must not be empty.
    Secrets shorter than ``min_length`` characters are dropped. A finding spans the secret; with
    ``whole_match`` it also includes the matched prefix, such as the name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A version id hashed from all fields, so editing a rule triggers a full rescan for it."""
        return (
            f"{self.kind}@{hashlib.sha256(json.dumps(self).encode()).hexdigest()[:16]}"
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_api_key", r"AIza[\w-]{35}"),
)

RULES = GENERIC_RULES + FORMAT_RULES
