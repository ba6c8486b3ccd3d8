FROM order_lines WHERE (('0x' || md5('42:sample:keep:' || id)[:15])::BIGINT >> 7) / 2 ** 53 < 0.35
