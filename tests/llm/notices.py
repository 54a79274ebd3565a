"""Real-world license notices and their expected classifications. Copyright holders are fictional."""

BSD_3 = """Copyright (c) 2021, Example Widgets Ltd.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of Example Widgets Ltd. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""

MIT = """MIT License

Copyright (c) 2020 A. Nonymous

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the “Software”), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""

LGPL = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""

GPL_CLAUSE = """GNU GENERAL PUBLIC LICENSE
Version 2, June 1991

(This alternative is allowed only for noncommercial distribution and only if you received the
program in object code or executable form with such an offer.)
"""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial.
"""

_CC = "This work is licensed under a Creative Commons {} International License."

# Maps category -> notice text -> expected license.
NOTICES = {
    "non-commercial": {
        _CC.format("Attribution-NonCommercial-ShareAlike 4.0"): "CC-BY-NC-SA-4.0",
        _CC.format("Attribution-NonCommercial-NoDerivatives 4.0"): "CC-BY-NC-ND-4.0",
        _CC.format(
            "Attribution\N{NON-BREAKING HYPHEN}NonCommercial\xa04.0"
        ): "CC-BY-NC-4.0",
        "Licensed under CC BY-NC 3.0": "CC-BY-NC-3.0",
        "Creative Commons Attribution-Noncommercial-No Derivative Works 2.5": "CC-BY-NC-ND-2.5",
        "under a Creative Commons Attribution Non-Commercial Share Alike licence": "CC-BY-NC-SA",
        '<a href="https://creativecommons.org/licenses/by-nc-sa/2.0/">': "CC-BY-NC-SA-2.0",
        "Photo: A. Nonymous (cc-by-nc)": "CC-BY-NC",
        "本作品采用CC BY-NC-SA 4.0许可协议": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-SA-NC 4.0": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0 NC": "CC-BY-4.0 WITH NonCommercial",
        "Creative Commons Attribution – Pas d’Utilisation Commerciale": "CC-BY-NC",
        "Licencia Creative Commons Atribución-NoComercial-CompartirIgual 4.0": "CC-BY-NC-SA-4.0",
        "einer Creative Commons Namensnennung - Nicht-kommerziell 3.0 Lizenz": "CC-BY-NC-3.0",
        "Creative Commons BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "Licensed under the Apache License 2.0 with the Commons Clause": "NonCommercial",
        "Released under the MIT License for research purposes only": "NonCommercial",
        "Licensed under CC BY 4.0. Commercial use requires a separate license.": "NonCommercial",
        "SPDX-License-Identifier: MIT AND CC-BY-NC-4.0": "CC-BY-NC-4.0",
        "Released under the MIT License, for non-commercial use only.": "NonCommercial",
        f"{BSD_3}4. It may not be used for any commercial purpose.": "NonCommercial",
        MIT.replace("without restriction", "noncommercially"): "MIT WITH NonCommercial",
    },
    "no-derivatives": {
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        _CC.format("Attribution-NoDerivatives 4.0"): "CC-BY-ND-4.0",
        "Attribution-NoDerivs 3.0 Unported": "CC-BY-ND-3.0",
    },
    "copyleft": {
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        "# SPDX-License-Identifier: Apache-2.0 AND LGPL-2.1-only": "LGPL-2.1-only",
        "available under the Creative Commons Attribution-ShareAlike License 3.0;": "CC-BY-SA-3.0",
        "This plugin is licenced under the GPLv2.": "GPL-2.0",
        "Licensed under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "GPL-3.0",
        "licensed under AGPLv3": "AGPL-3.0",
        GPL_CLAUSE: "GPL-2.0",
        LGPL: "LGPL-2.1",
        LGPL.replace("Lesser", "Library").replace("2.1", "2"): "LGPL-2.0",
    },
    "permissive": {
        BSD_3: "BSD-3-Clause",
        BSD_3.partition("3.")[0]: "BSD-2-Clause",
        MIT: "MIT",
        _CC.format("Attribution 4.0"): "CC-BY-4.0",
        "(c) Example Corp. All rights reserved.\nLicensed under the MIT license.": "MIT",
        "SPDX-License-Identifier: BSD-3-Clause\n(c) Example. All rights reserved.": "BSD-3-Clause",
        "Do not edit. Published under the Apache License 2.0.": "Apache-2.0",
        "Released under the MIT License, for commercial and non-commercial use.": "MIT",
        '"license": "ISC",': "ISC",
        "This is an open access article under the CC BY license.": "CC-BY",
        "Licensed under the 3-clause BSD license": "BSD-3-Clause",
        "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
    },
    "public-domain": {
        UNLICENSE: "Unlicense",
        "The data is released under CC0.": "CC0-1.0",
        "https://creativecommons.org/publicdomain/zero/1.0/": "CC0-1.0",
    },
    "proprietary": {
        "Proprietary and confidential. Parts are licensed under the MIT License.": "Proprietary",
        "© 2024 Example News. All rights reserved.": "All-Rights-Reserved",
        "Photo: CC BY 4.0. © Example News. All Rights Reserved": "All-Rights-Reserved",
        f"All rights reserved. {'and so on ' * 100} Photo: CC BY 4.0": "All-Rights-Reserved",
        "All rights reserved. It is not licensed under the MIT License.": "All-Rights-Reserved",
    },
    None: {
        "Please cc by Monday; the MIT license plate is under the seat.": None,
        "This code is no longer available under the Apache License, Version 2.0.": None,
    },
}
