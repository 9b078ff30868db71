WITH {{calls}}
FROM incoming
