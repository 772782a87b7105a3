"""Templates for public license notices and short license mentions, in SPDX template markup."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label and the template that matches its text.

    `markup` is text with `<<beginOptional>>`, `<<endOptional>>` and `<<var;...>>` tags. A
    variable's `match` is `.+`, `.*` or `.{m,n}` for arbitrary words, or `a|b c` for alternatives.
    """

    label: str
    markup: str


# Phrases that mention a license but are not a full notice.
MENTION_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)


def _optional_markup(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _variable_markup(name: str, pattern: str = ".+") -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_LICENSED_UNDER_MARKUP = (
    _variable_markup(
        "verb", "licensed|licenced|released|distributed|published|available"
    )
    + f" under {_optional_markup('the terms of')} {_optional_markup(_variable_markup('article', 'the|a|an'))}"
)
_LICENSE_MARKUP = _variable_markup("license", "license|licence")
_SOFTWARE_MARKUP = _variable_markup("software", "software|materials|work")

# Creative Commons condition codes mapped to the accepted spellings of their full names.
_CREATIVE_COMMONS_TERMS = {
    "nc": "NonCommercial|Non Commercial",
    "nd": "NoDerivatives|NoDerivs|No Derivatives",
    "sa": "ShareAlike|Share Alike",
}
# GNU licenses as (identifier, name qualifier, versions).
_GNU_LICENSES = (
    ("gpl", "", ("2.0", "3.0")),
    ("lgpl", _variable_markup("qualifier", "Lesser|Library"), ("2.0", "2.1", "3.0")),
    ("agpl", "Affero", ("3.0",)),
)

_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional_markup("1.")} Redistributions of source
    code must retain the {_optional_markup("above")} copyright notice, this list of conditions and the
    following disclaimer. {_optional_markup("2.")} Redistributions in binary form must reproduce the
    {_optional_markup("above")} copyright notice, this list of conditions and the following disclaimer in
    the documentation and/or other materials provided with the distribution."""

# Grant clauses of short licenses, and one-line notices of longer ones.
_BASE_NOTICE_TEMPLATES = (
    LicenseTemplate("mit", f"{_LICENSED_UNDER_MARKUP} MIT {_LICENSE_MARKUP}"),
    LicenseTemplate(
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        {_variable_markup("subject")} to deal in the {_SOFTWARE_MARKUP} without restriction, including
        {_optional_markup("without limitation")} the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the {_SOFTWARE_MARKUP}, and to permit persons to whom
        the {_SOFTWARE_MARKUP} {_variable_markup("verb", "is|are")} furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice
        {_optional_markup("(including the next paragraph)")} shall be included in all copies or
        substantial portions of the {_SOFTWARE_MARKUP}.""",
    ),
    LicenseTemplate(
        "bsd-2-clause", f"{_BSD_CONDITIONS} THIS {_SOFTWARE_MARKUP} IS PROVIDED"
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} {_optional_markup("3.")} Neither the name of {_variable_markup("holder")} nor the
        names of {_variable_markup("whose", ".*")} contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "isc",
        f"""Permission to use, copy, modify, and{_optional_markup("/or")} distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
    ),
    LicenseTemplate(
        "apache-2.0",
        f"{_LICENSED_UNDER_MARKUP} Apache {_optional_markup(_LICENSE_MARKUP)}, {_optional_markup('Version')} 2.0",
    ),
    LicenseTemplate(
        "mpl-2.0",
        f"""This Source Code Form is subject to the terms of the Mozilla Public {_LICENSE_MARKUP},
        {_variable_markup("version", "v.|version")} 2.0.""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate(
        "cc0-1.0",
        f"{_LICENSED_UNDER_MARKUP} {_optional_markup('Creative Commons')} {_variable_markup('zero', 'CC0|CC Zero')}",
    ),
)


def _build_gnu_notices() -> list[LicenseTemplate]:
    notices = []
    for name, qualifier, versions in _GNU_LICENSES:
        title = f"GNU {qualifier} General Public {_LICENSE_MARKUP}"
        publisher = _optional_markup("as published by the Free Software Foundation,")
        for version in versions:
            short_version = version.removesuffix(".0")
            # A bare "2" would also match "2.1", so require the standard header's trailing "of".
            is_ambiguous = f"{short_version}.1" in versions
            pattern = (
                f"version {short_version} of"
                if is_ambiguous
                else f"version {short_version}|v{short_version}|v. {short_version}"
            )
            markup = f"{title} {publisher} {_optional_markup('either')} {_variable_markup('version', pattern)}"
            notices.append(LicenseTemplate(f"{name}-{version}", markup))
    return notices


def _build_creative_commons_notices() -> list[LicenseTemplate]:
    notices = []
    for terms in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        terms_markup = " ".join(
            _variable_markup(term, _CREATIVE_COMMONS_TERMS[term]) for term in terms
        )
        for version in ("2.0", "2.5", "3.0", "4.0"):
            label = "-".join(["cc", "by", *terms, version])
            notices.append(LicenseTemplate(label, label))
            notices.append(
                LicenseTemplate(
                    label, f"Creative Commons Attribution {terms_markup} {version}"
                )
            )
    return notices


def _add_spdx_tag_templates(
    notices: list[LicenseTemplate],
) -> tuple[LicenseTemplate, ...]:
    labels = dict.fromkeys(notice.label for notice in notices)
    return (
        *notices,
        *(
            LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
            for label in labels
        ),
    )


NOTICE_TEMPLATES = _add_spdx_tag_templates(
    [*_BASE_NOTICE_TEMPLATES, *_build_gnu_notices(), *_build_creative_commons_notices()]
)
