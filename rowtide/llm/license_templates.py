"""Text templates matched by the license scanner."""

from __future__ import annotations

import math
from dataclasses import dataclass

from rowtide.llm.texts import bare


@dataclass(frozen=True)
class LicenseTemplate:
    """Text to match and its license ``label``. ``tolerance`` is the fraction of words that may differ in a match."""

    name: str
    label: str
    text: str
    tolerance: float = 0.0

    @property
    def words(self) -> list[bytes]:
        return bare(self.text.encode()).split()

    @property
    def max_edits(self) -> int:
        return math.floor(self.tolerance * len(self.words))


def phrase_template(text: str, label: str) -> LicenseTemplate:
    """Create an exact-match template for a short phrase, using the phrase as its name."""
    return LicenseTemplate(text, label, text)


def notice(label: str, text: str) -> LicenseTemplate:
    """Create a fuzzy-match template for a standard notice, allowing a word edit distance of up to 20% of its length."""
    return LicenseTemplate(f"{label} notice", label, text, tolerance=0.2)


# The names of the three most common licenses.
COMMON_LICENSE_NAMES = (
    phrase_template("mit license", "mit"),
    phrase_template("apache license", "apache"),
    phrase_template("general public license", "gpl"),
)

# Other license names, license identifiers and rights statements.
OTHER_LICENSE_NAMES = (
    phrase_template("lesser general public license", "lgpl"),
    phrase_template("affero general public license", "agpl"),
    phrase_template("free documentation license", "gfdl"),
    phrase_template("mozilla public license", "mpl"),
    phrase_template("eclipse public license", "epl"),
    phrase_template("boost software license", "boost"),
    phrase_template("bsd license", "bsd"),
    phrase_template("isc license", "isc"),
    phrase_template("creative commons attribution", "cc-by"),
    phrase_template("cc by 4.0", "cc-by"),
    phrase_template("cc by-sa", "cc-by-sa"),
    phrase_template("cc by-nc", "cc-by-nc"),
    phrase_template("cc by-nd", "cc-by-nd"),
    phrase_template("cc0 1.0", "cc0"),
    phrase_template("spdx-license-identifier: mit", "mit"),
    phrase_template("spdx-license-identifier: apache", "apache"),
    phrase_template("spdx-license-identifier: gpl", "gpl"),
    phrase_template("spdx-license-identifier: bsd", "bsd"),
    phrase_template("all rights reserved", "all-rights-reserved"),
)

# The opening sentences of the standard license notices.
NOTICES = (
    notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    notice(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    notice(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    ),
    notice(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""",
    ),
    notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    notice(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    notice(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software""",
    ),
    notice(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions""",
    ),
)

TEMPLATES = (*COMMON_LICENSE_NAMES, *OTHER_LICENSE_NAMES, *NOTICES)
