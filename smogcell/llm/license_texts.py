"""License texts and notices as templates: ``[[...]]`` may be missing, ``{{n}}`` stands for up to n words of any kind."""

#: Short phrases that name a license by themselves.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

_REDISTRIBUTION = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
[[1.]] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
[[2.]] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_NO_ENDORSEMENT = """
[[3.]] Neither the name of {{12}} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY {{12}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE.
"""

#: Whole licenses. A text with other conditions than these is another license, or none.
TEXTS = (
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be
included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {{12}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""),
    ("bsd-2-clause", _REDISTRIBUTION + _DISCLAIMER),
    ("bsd-3-clause", _REDISTRIBUTION + _NO_ENDORSEMENT + _DISCLAIMER),
    ("isc", """
Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {{12}} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{12}} BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""),
    ("zlib", """
Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:
[[1.]] The origin of this software must not be misrepresented; you must not claim that you wrote
the original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
[[2.]] Altered source versions must be plainly marked as such, and must not be misrepresented as
being the original software.
[[3.]] This notice may not be removed or altered from any source distribution.
"""),
)

#: How a work says which license it is under, by the licenses' own instructions on how to apply them.
NOTICES = (
    ("mit", "licensed under the [[terms of the]] MIT license"),
    ("apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
[[{{1}}://www.apache.org/licenses/LICENSE-2.0]]
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied.
"""),
    ("apache-2", "licensed under the Apache License Version 2 [[.0]]"),
    ("gpl-2", "under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation;]] [[either]] version 2"),
    ("gpl-3", "under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation,]] [[either]] version 3"),
    ("lgpl-2.1", "under the [[terms of the]] GNU Lesser General Public License [[as published by the Free Software Foundation;]] [[either]] version 2.1"),
    ("lgpl-3", "under the [[terms of the]] GNU Lesser General Public License [[as published by the Free Software Foundation,]] [[either]] version 3"),
    ("agpl-3", "under the [[terms of the]] GNU Affero General Public License [[as published by the Free Software Foundation,]] [[either]] version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, [[v.]] [[version]] 2.0"),
    ("cc-by", "Creative Commons Attribution {{1}} .0 [[{{1}}]] license"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike {{1}} .0 [[{{1}}]] license"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial {{1}} .0 [[{{1}}]] license"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives {{1}} .0 [[{{1}}]] license"),
    ("all-rights-reserved", "[[copyright {{6}}]] all rights reserved"),
)
