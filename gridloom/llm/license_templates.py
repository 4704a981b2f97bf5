"""Default templates for license detection: license names and standard notice texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. A match requires all key phrases, or the full text if there are none."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _phrases(*labeled_phrases: tuple[str, str]) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(phrase, label, phrase) for phrase, label in labeled_phrases
    )


COMMON_NAMES = _phrases(
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

ADDITIONAL_NAMES = _phrases(
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("gnu free documentation license", "gfdl"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu general public license version 3", "gpl-3"),
    ("apache license version 2.0", "apache-2.0"),
    ("mozilla public license", "mpl"),
    ("eclipse public license", "epl"),
    ("creative commons attribution", "cc-by"),
    ("cc by nc", "cc-by-nc"),
    ("cc by nd", "cc-by-nd"),
    ("cc by sa", "cc-by-sa"),
    ("cc0 1.0", "cc0"),
    ("all rights reserved", "all-rights-reserved"),
)

# The opening text of the notices that these licenses require.
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "are permitted provided"),
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "zlib grant",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    LicenseTemplate(
        "public domain dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
        ("gnu general public license", "any later version"),
    ),
)

TEMPLATES = COMMON_NAMES + ADDITIONAL_NAMES + NOTICES
