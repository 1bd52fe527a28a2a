from cobiota.cli import main

main()
