"""Licence names and wordings as they stand in real files."""

from __future__ import annotations

import pytest

from alphaframe.llm import licenses

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
       "documentation files (the \"Software\"), to deal\n# in the Software without restriction, including the rights to "
       "use, copy and to permit persons to whom the Software is furnished to do so")
BSD = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that "
       "the following conditions are met: ")
LABELS = {
    "GNU General Public License v3.0": "gpl,gpl-3.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Mozilla Public License 1.1": "mpl-1.1",
    "Mozilla Public License, v. 2.0": "mpl-2.0",
    "released into the public\n# domain": "public-domain",
    "All rights\n * reserved": "proprietary",
    "Expat License": "mit",
    "PSF License": "python-2.0",
    "Free Public License": "0bsd",
    "CC BY-SA 4.0": "cc-by-sa-4.0",
    MIT + ", subject to the following conditions:": "mit",
    MIT + ".\n": "mit-0",
    BSD + "1. Redistributions of source code": "bsd-2-clause",
    BSD + "3. Neither the name may be used to endorse or promote products": "bsd-3-clause",
    BSD + "3. All advertising materials mentioning features or use of this software must say so. 4. The name must not "
          "be used to endorse or promote products": "bsd-4-clause",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice": "isc",
    "Open the general server; common rights to a domain": "",
}


@pytest.fixture(scope="module")
def found(spark):
    rows = list(enumerate(LABELS))
    return {rows[r["doc_id"]][1]: r["labels"] for r in licenses.detect(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}


@pytest.mark.parametrize("text", LABELS)
def test_labels(found, text):
    assert found[text] == LABELS[text]
