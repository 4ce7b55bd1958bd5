"""Text templates for detecting common licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice. Its ``key_phrases``, by default the whole text, must match word for word."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Standalone licence names, which match anywhere in a document.
LICENCE_NAMES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version."
)
_GNU_TITLES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}

_CREATIVE_COMMONS_TITLES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The opening of each licence's standard notice, which often does not name the licence.
LICENCE_NOTICES = (
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License",
        ("except in compliance", "Apache"),
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("source and binary forms", "are permitted", "must retain"),
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("with or without fee", "appear in all copies"),
    ),
    Template(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License",),
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-mark", "cc0", "CC0 1.0"),
    Template("rights-reserved", "all-rights-reserved", "All rights reserved"),
    *(
        Template(
            f"{label}-notice",
            label,
            _GNU_NOTICE.format(title),
            (title, "redistribute it"),
        )
        for label, title in _GNU_TITLES.items()
    ),
    *(
        Template(f"cc-{terms}-{version}-{form}", f"cc-{terms}", f"{wording} {version}")
        for terms, title in _CREATIVE_COMMONS_TITLES.items()
        for form, wording in (
            ("mark", f"CC {terms}"),
            ("title", f"Creative Commons {title}"),
        )
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)

TEMPLATES = (*LICENCE_NAMES, *LICENCE_NOTICES)
