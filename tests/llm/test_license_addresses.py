"""The same licence is found whatever address of its publisher a copy carries."""

from __future__ import annotations

import re
from importlib.resources import files

from ledgerlens.llm.licenses import find_licenses, known_licenses

PUBLISHED = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA  02110-1301  USA",
    "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA",
    "59 Temple Place - Suite 330,\n Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]


def test_every_published_address(spark):
    rows = []
    for name in ("GPL-2.0", "LGPL-2.1"):
        (file,) = [f for f in files("ledgerlens.llm").joinpath("license_texts").iterdir() if f.name.startswith(name)]
        text = file.read_text("utf-8")
        for address in PUBLISHED:
            copy, changed = re.subn(r"51 Franklin St[^\n]*(?:\n[^\n]*)??USA", address, text)
            assert changed
            rows.append((file.name.removesuffix(".txt"), copy))
    df = spark.createDataFrame([*rows, ("none", "59 Temple Place, Boston, MA, USA")], "name string, text string")
    found = find_licenses(df, known_licenses(spark)).collect()
    assert len(found) == 11 and all((r.license or "none") == r.name for r in found)
