"""A plain-Python reading of the CSV dialect, record by record, to check the Spark assembler.

It walks each file's lines in order: a record starts at a non-blank line outside quotes and
absorbs following lines while a quoted field is still open.
"""


def parse_file(lines):
    """``lines``: sorted ``(line_no, text)``; returns the header fields and ``(line_no, fields)`` records."""
    recs = []
    hdr_fields, _ = split_record(lines[0][1]) if lines and lines[0][0] == 1 else (None, None)
    body = [l for l in lines if l[0] > 1]
    k = 0
    while k < len(body):
        no, text = body[k]
        if text == "":
            k += 1; continue
        buf = text
        while True:
            fields, open_ = split_record(buf)
            if not open_ or k + 1 >= len(body):
                break
            k += 1
            buf = buf + "\n" + body[k][1]
        recs.append((no, fields))
        k += 1
    return hdr_fields, recs

def split_record(s):
    """Fields of one record and whether it ends inside an open quoted field."""
    fields = []; i = 0; n = len(s)
    while True:
        if i < n and s[i] == '"':
            j = i + 1; val = []
            closed = False
            while j < n:
                ch = s[j]
                if ch == '\\' and j + 1 < n:
                    val.append(s[j+1]); j += 2; continue
                if ch == '\\':
                    j += 1; val.append('\\'); continue
                if ch == '"':
                    closed = True; j += 1; break
                val.append(ch); j += 1
            if not closed:
                fields.append(''.join(val) or None)
                return fields, True
            # tail to comma
            k = s.find(',', j)
            tail = s[j:] if k < 0 else s[j:k]
            v = ''.join(val) + tail
            fields.append(v or None)
            if k < 0: return fields, False
            i = k + 1
        else:
            k = s.find(',', i)
            v = s[i:] if k < 0 else s[i:k]
            fields.append(v or None)
            if k < 0: return fields, False
            i = k + 1
