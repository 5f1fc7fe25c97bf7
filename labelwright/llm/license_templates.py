"""Default phrases and notice templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. Licenses in a ``family`` have similar text, so only the best match is reported."""

    label: str
    family: str
    text: str


# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License"
)

# Short notices and distinctive sentences from the published license texts.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("apache-2", "apache", "Apache License, Version 2.0"),
    LicenseTemplate(
        "apache-2",
        "apache",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate("gpl-2", "gnu", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "gnu", "GNU General Public License, version 3"),
    LicenseTemplate("gpl-2", "gnu", _GNU_NOTICE.format("General", "2")),
    LicenseTemplate("gpl-3", "gnu", _GNU_NOTICE.format("General", "3")),
    LicenseTemplate("lgpl-2.1", "gnu", _GNU_NOTICE.format("Lesser General", "2.1")),
    LicenseTemplate("lgpl-3", "gnu", _GNU_NOTICE.format("Lesser General", "3")),
    LicenseTemplate("lgpl-3", "gnu", "GNU Lesser General Public License, version 3"),
    LicenseTemplate("agpl-3", "gnu", _GNU_NOTICE.format("Affero General", "3")),
    LicenseTemplate("agpl-3", "gnu", "GNU Affero General Public License, version 3"),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "cc", "CC BY 4.0"),
    LicenseTemplate("cc-by", "cc", "Creative Commons Attribution 4.0 International"),
    LicenseTemplate("cc-by-sa", "cc", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "cc", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nc", "cc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate(
        "all-rights-reserved", "all-rights-reserved", "All rights reserved"
    ),
)
