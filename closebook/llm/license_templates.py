"""Licence texts to look for, each with the phrases that it must contain.

A notice is the wording that files carry; it matches when most of its rare
words stand at their places and every key phrase is present. Phrases and tags
match only word for word.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that name a licence by themselves.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# SPDX identifiers as files carry them, with the label of each; versions and suffixes may follow.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD": "bsd", "0BSD": "bsd", "ISC": "isc", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3",
    "LGPL": "lgpl", "AGPL": "agpl", "MPL-2.0": "mpl-2", "EPL": "epl", "BSL-1.0": "boost", "Zlib": "zlib",
    "Unlicense": "unlicense", "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc",
}
TAGS = tuple(Template(label, f"SPDX-License-Identifier: {name}") for name, label in SPDX.items())

# Grant and header texts as published with each licence, and common one-line notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software without "
             "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
             "distribute, sublicense, and/or sell copies of the Software",
             ("free of charge", "to deal in the software without restriction")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
             "without fee is hereby granted, provided that the above copyright notice and this permission "
             "notice appear in all copies", ("with or without fee", "appear in all copies")),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met",
             ("source and binary forms", "with or without modification")),
    Template("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy "
             "of the License at http://www.apache.org/licenses/LICENSE-2.0",
             ("except in compliance with the license", "apache org licenses license 2 0")),
    Template("gpl-2", "licensed under the GNU General Public License, version 2",
             ("gnu general public license", "version 2")),
    Template("gpl-3", "licensed under the GNU General Public License, version 3",
             ("gnu general public license", "version 3")),
    Template("gpl-2", "under the terms of the GNU General Public License as published by the Free Software "
             "Foundation; either version 2 of the License, or (at your option) any later version",
             ("gnu general public license", "version 2 of the license")),
    Template("gpl-3", "under the terms of the GNU General Public License as published by the Free Software "
             "Foundation, either version 3 of the License, or (at your option) any later version",
             ("gnu general public license", "version 3 of the license")),
    Template("gpl-2", "the GNU General Public License Version 2, June 1991", ("gnu general public license version 2",)),
    Template("gpl-3", "the GNU General Public License Version 3, 29 June 2007", ("gnu general public license version 3",)),
    Template("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software "
             "Foundation", ("gnu affero general public license",)),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
             "published by the Free Software Foundation",
             ("gnu general public license", "free software foundation")),
    Template("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             ("mozilla public license",)),
    Template("epl", "This program and the accompanying materials are made available under the terms of the Eclipse "
             "Public License", ("eclipse public license",)),
    Template("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
             "of the software and accompanying documentation covered by this license",
             ("accompanying documentation covered by this license",)),
    Template("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will "
             "the authors be held liable for any damages arising from the use of this software",
             ("provided as is without any express or implied warranty", "authors be held liable")),
    Template("unlicense", "This is free and unencumbered software released into the public domain",
             ("unencumbered software", "public domain")),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
             ("creative commons attribution sharealike",)),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
             ("creative commons attribution 4 0",)),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
             ("creative commons attribution noncommercial 4 0",)),
    Template("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
             "License", ("creative commons attribution noncommercial sharealike",)),
    Template("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
             ("creative commons attribution noderivatives",)),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or "
             "neighboring rights to this work", ("waived all copyright and related or neighboring rights",)),
)
