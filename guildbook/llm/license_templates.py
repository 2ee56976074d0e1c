"""Text templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text template that identifies the licence ``label``.

    Square brackets mark required phrases, which a match must contain word for word. Every template
    has at least one. Matching ignores case and punctuation.
    """

    name: str
    label: str
    text: str


# Unversioned names of the three most common licence families.
FAMILY_NAMES = (
    Template("mit-name", "mit", "[MIT License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("gpl-name", "gpl", "[General Public License]"),
)

# Names of other licences, and the opening sentences of the standard notices.
NOTICES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " [without restriction]",
    ),
    Template(
        "apache-2.0-notice", "apache-2.0", "under the [Apache License], Version [2.0]"
    ),
    Template(
        "gpl-2.0-notice",
        "gpl-2.0",
        "under the [GNU General Public License], [version 2]",
    ),
    Template(
        "gpl-3.0-notice",
        "gpl-3.0",
        "under the [GNU General Public License], [version 3]",
    ),
    Template("lgpl-name", "lgpl", "GNU [Lesser General Public License]"),
    Template("agpl-name", "agpl", "GNU [Affero General Public License]"),
    Template(
        "mpl-2.0-notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    Template("cc0-name", "cc0-1.0", "[CC0 1.0] Universal"),
    Template("cc-by-short", "cc-by-4.0", "under [CC BY 4.0]"),
    Template("cc-by-sa-short", "cc-by-sa-4.0", "under [CC BY-SA 4.0]"),
    Template("cc-by-nc-short", "cc-by-nc-4.0", "under [CC BY-NC 4.0]"),
    Template(
        "cc-by-name", "cc-by-4.0", "[Creative Commons] [Attribution 4.0] International"
    ),
    Template(
        "cc-by-sa-name",
        "cc-by-sa-4.0",
        "Creative Commons [Attribution-ShareAlike 4.0] International",
    ),
    Template(
        "cc-by-nc-name",
        "cc-by-nc-4.0",
        "Creative Commons [Attribution-NonCommercial 4.0] International",
    ),
    Template("rights-reserved", "all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = FAMILY_NAMES + NOTICES
