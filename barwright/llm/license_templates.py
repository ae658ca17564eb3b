"""Text templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A passage that identifies a `license`. `form` distinguishes templates for the same license."""

    license: str
    form: str
    text: str


# Short notices, and the opening of each license's standard text or file header, by SPDX identifier.
TEMPLATES = (
    Template(
        "AGPL-3.0",
        "notice",
        "Licensed under the GNU Affero General Public License, version 3",
    ),
    Template("Apache-2.0", "notice", "Licensed under the Apache License, Version 2.0"),
    Template(
        "Apache-2.0",
        "text",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "BSD",
        "text",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    Template("CC-BY-4.0", "notice", "Licensed under CC BY 4.0"),
    Template("CC-BY-4.0", "name", "Creative Commons Attribution 4.0 International"),
    Template("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0"),
    Template(
        "CC-BY-NC-4.0",
        "name",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    Template("CC-BY-NC-ND-4.0", "notice", "Licensed under CC BY-NC-ND 4.0"),
    Template("CC-BY-NC-SA-4.0", "notice", "Licensed under CC BY-NC-SA 4.0"),
    Template("CC-BY-ND-4.0", "notice", "Licensed under CC BY-ND 4.0"),
    Template("CC-BY-SA-4.0", "notice", "Licensed under CC BY-SA 4.0"),
    Template(
        "CC-BY-SA-4.0",
        "name",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    Template("CC0-1.0", "name", "CC0 1.0 Universal"),
    Template(
        "GPL-2.0", "notice", "Licensed under the GNU General Public License, version 2"
    ),
    Template(
        "GPL-2.0",
        "text",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    Template(
        "GPL-3.0", "notice", "Licensed under the GNU General Public License, version 3"
    ),
    Template(
        "GPL-3.0",
        "text",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    Template(
        "ISC",
        "text",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "LGPL-3.0",
        "notice",
        "Licensed under the GNU Lesser General Public License, version 3",
    ),
    Template("LicenseRef-Proprietary", "notice", "All rights reserved"),
    Template("MIT", "notice", "under the MIT License"),
    Template(
        "MIT",
        "text",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "MPL-2.0",
        "text",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "text",
        "This is free and unencumbered software released into the public domain.",
    ),
)
