regexp_replace({{lower_text}}, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')
