from setwarden.cli import main

main()
