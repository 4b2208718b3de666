"""Pure-Python versions of the archive datasets, written from the dataset
rules one row at a time, to check the Spark jobs against."""
import io, zipfile, csv, unicodedata, re, datetime as dt
from decimal import Decimal
import duckdb

def strip_acc(s): return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
def readable(content):
    try:
        z = zipfile.ZipFile(io.BytesIO(content)); return z if z.testzip() is None else None
    except Exception: return None
def rows_of(z, name, enc):
    return [r for r in csv.reader(io.TextIOWrapper(z.open(name), encoding=enc, newline=""), delimiter=";") ]
def grouped(t):
    if t is None or t == "": return None
    try: return float(t.replace(".", "").replace(",", "."))
    except ValueError: return None
def dcomma(t):
    if t is None or t == "": return None
    try: return float(t.replace(",", "."))
    except ValueError: return None
def ddate(t):
    if not t or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", t): return None
    try: return dt.datetime.strptime(t, "%d/%m/%Y").date()
    except ValueError: return None
def landed(d, ds):
    con = duckdb.connect()
    return con.execute(f"select file_id, path, content from '{d}/landed_files.parquet' where dataset='{ds}'").fetchall()

def revenue(d):
    acc = {}
    for fid, path, content in landed(d, "receita"):
        z = readable(content)
        if not z: continue
        names = [i.filename for i in z.infolist() if i.filename.lower().endswith(".csv")]
        if not names: continue
        rows = [r for r in rows_of(z, names[0], "iso-8859-1") if r]
        hdr = [strip_acc(h).lower().replace(" ", "_") for h in rows[0]]
        ix = {c: (hdr.index(c) if c in hdr else None) for c in ["categoria_economica","origem_receita","valor_previsto_atualizado","valor_realizado","data_lancamento"]}
        def g(r, c):
            i = ix[c]
            if i is None or i >= len(r) or r[i] == "": return None
            return r[i]
        for r in rows[1:]:
            dd = ddate(g(r, "data_lancamento"))
            k = (fid, dd.year if dd else None, dd.month if dd else None, g(r,"categoria_economica"), g(r,"origem_receita"))
            a = acc.setdefault(k, [None, None, 0])
            for j, c in ((0, "valor_realizado"), (1, "valor_previsto_atualizado")):
                v = grouped(g(r, c))
                if v is not None: a[j] = (a[j] or Decimal(0)) + Decimal(repr(v))
            a[2] += 1
    return [k + (float(a[0]) if a[0] is not None else None, float(a[1]) if a[1] is not None else None, a[2]) for k, a in acc.items()]

BUD = ["EXERCÍCIO","NOME FUNÇÃO","NOME SUBFUNÇÃO","ORÇAMENTO ATUALIZADO (R$)","ORÇAMENTO REALIZADO (R$)"]
def budget(d):
    out = []
    for fid, path, content in landed(d, "orcamentos"):
        z = readable(content)
        if not z: continue
        for n in [i.filename for i in z.infolist() if i.filename.lower().endswith(".csv")]:
            rows = rows_of(z, n, "iso-8859-1")
            hdr = rows[0]
            ix = [hdr.index(c) if c in hdr else None for c in BUD]
            for ln, r in enumerate(rows[1:], start=1):
                if not r: continue
                f = [(r[i] if i is not None and i < len(r) and r[i] != "" else None) for i in ix]
                try: ex = int(f[0].strip()) if f[0] is not None else None
                except ValueError: ex = None
                if ex is None: continue
                out.append((fid, n, ln, ex, f[1], f[2], grouped(f[3]), grouped(f[4])))
    return out

def pensions(d):
    out = []
    for fid, path, content in landed(d, "inss"):
        rows = list(csv.reader(io.StringIO(content.decode("utf-8"), newline=""), delimiter=";"))
        hdr = rows[0]
        for r in rows[1:]:
            if not r or len(r) < len(hdr) or any(x.strip() in ("", "NA") for x in r): continue
            def gi(c): 
                try: return int(r[hdr.index(c)])
                except ValueError: return None
            y = gi("ano")
            out.append((dt.date(y, 12, 31) if y else None, r[hdr.index("estado_uf")], gi("total_emitido")))
    return out
