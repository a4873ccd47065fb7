"""Quality rules and license scans on small texts with hand-worked results."""

import random
import re

from dimforge.llm import host_rules

DOCS = "doc_id long, text string, source string, kept string, n_words string"


def test_measures_of_a_text():
    text = "a b c d a b c\n\n$x é|\n$x é|\n"
    assert host_rules.measure_text(text) == (11, 15, 4, 1, 6)
    assert host_rules.measure_text("a a a a") == (4, 4, 0, 0, 4)
    assert host_rules.measure_text(None) == host_rules.measure_text("") == (0, 0, 0, 0, 0)


def test_hosts_that_nearly_always_fail_take_their_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short", "bad", "x", "x") for i in range(40)] + [(40, good, "bad", "x", "x")]
    rows += [(100 + i, good, f"h{i % 4}", "x", "x") for i in range(200)]
    rows += [(900, good, None, "x", "x"), (901, None, None, "x", "x"), (902, "", "h1", "x", "x"), (100, good, "h0", "x", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    assert not found[40].kept and not found[40].base_failed
    assert not found[0].kept and not found[901].kept and not found[902].kept
    assert found[900].kept and found[100].kept
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [100, *range(100, 300), 900]
    assert host_rules.judge_documents(docs.limit(0)).count() == 0
    assert host_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_a_small_host_is_drawn_towards_the_others():
    alpha, beta = host_rules.beta_prior(1000, 100, 10, 1000 * 0.01)
    assert abs(alpha / (alpha + beta) - 0.1) < 0.01
    assert (1 + alpha) / (1 + alpha + beta) < 0.2


def as_expression(template):
    """A template as a regular expression over words that each end in a blank."""

    def word(text):
        gap = re.fullmatch(r"\{(#?)(\d)\}", text)
        return rf"(?:{r'\d' if gap[1] else r'\S'}+ ){{0,{gap[2]}}}" if gap else f"{text} "

    run = lambda text: "".join(map(word, text.split()))
    choice = lambda text: f"(?:{'|'.join(map(run, text.split('|')))})"
    parts = re.findall(r"\[[^]]*\]|\([^)]*\)|[^\[(]+", template)
    return "".join(choice(p[1:-1]) + "?" * (p[0] == "[") if p[0] in "[(" else run(p) for p in parts)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
