CASE WHEN ('0x' || md5('123:' || id)[:8])::BIGINT / 2 ** 32 < 0.6 THEN 'train'
     WHEN ('0x' || md5('123:' || id)[:8])::BIGINT / 2 ** 32 < 0.8 THEN 'validate'
     ELSE 'test' END
